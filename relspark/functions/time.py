"""Calendar helpers that do not depend on the session time zone.

``to_date(ts)`` follows ``spark.sql.session.timeZone``; these helpers take the
zone as an argument so a job gives the same days on any session.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def instant(text: str) -> datetime:
    """An ISO date-time text read as UTC when it names no zone."""
    t = datetime.fromisoformat(text)
    return t if t.tzinfo else t.replace(tzinfo=timezone.utc)


def _floor_div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("long")


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of instant ``ts`` on the wall clock of ``zone`` (daylight saving included)."""
    wall = F.from_utc_timestamp(ts, zone)
    return F.date_from_unix_date(_floor_div(F.unix_micros(wall), MICROS_PER_DAY).cast("int"))


def utc_date(ts: Column) -> Column:
    """Calendar date of instant ``ts`` in UTC."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def local_month(ts: Column, zone: str) -> Column:
    """First day of the calendar month of ``ts`` in ``zone``."""
    return F.trunc(local_date(ts, zone), "month")


def local_midnight(d: Column, zone: str) -> Column:
    """The instant of midnight at the start of date ``d`` in ``zone``."""
    wall = F.timestamp_micros((F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY)))
    return F.to_utc_timestamp(wall, zone)
