"""Changes to a written table of readings by month that leave the months they don't concern untouched."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.functions.time import instant, local_midnight, local_month
from relspark.plans.readings import ZONE, month_label
from relspark.session import work_path
from relspark.sources.editions import commits, has_change, partition_folders, read_partitions, replace_partitions
from relspark.sources.tables import read_table, read_written, write_table

REST = "default"


def month_partition(event_time: Column, first: str, last: str, zone: str) -> Column:
    """Partition of an instant: its local month between ``first`` and ``last``, or else ``default``."""
    month = local_month(event_time, zone)
    inside = month.between(F.lit(date.fromisoformat(first + "-01")), F.lit(date.fromisoformat(last + "-01")))
    return F.when(inside, month_label(month)).otherwise(F.lit(REST))


def write_months(spark: SparkSession, base: str, path: str, first: str, last: str, zone: str) -> None:
    """Write all readings as a table of monthly partitions at ``path``, unless it exists."""
    if not commits(spark, path):
        labelled = read_table(spark, base, "readings").withColumn(
            "partition", month_partition(F.col("event_time"), first, last, zone))
        replace_partitions(spark, path, labelled, change="load")


def _schema(spark: SparkSession, base: str):
    return read_table(spark, base, "readings").withColumn("partition", F.lit(REST)).schema


def _next_month(month: date) -> date:
    return (month + timedelta(days=31)).replace(day=1)


def partition_split_default(spark: SparkSession, base: str, new_month: str = "2024-07", first: str = "2023-01",
                            last: str = "2024-06", zone: str = ZONE, out: str | None = None) -> DataFrame:
    """Give ``new_month`` a partition of its own, with the rows of ``default`` that fall into it; return the table.

    The table at ``out`` is written first when there is none. The two partitions change in one step, so a run that
    stops halfway can be repeated, and a repeated run moves only rows that have come in since.
    """
    out = out or work_path(spark, "partition_split_default")
    write_months(spark, base, out, first, last, zone)
    schema = _schema(spark, base)
    month = date.fromisoformat(new_month + "-01")
    name = month.strftime("y%Ym%m")
    start, end = (local_midnight(F.lit(d), zone) for d in (month, _next_month(month)))
    moves = (F.col("partition") == REST) & (F.col("event_time") >= start) & (F.col("event_time") < end)
    if not read_partitions(spark, out, schema, [REST]).where(moves).isEmpty():
        rows = read_partitions(spark, out, schema, [REST, name])
        replace_partitions(spark, out, rows.withColumn("partition", F.when(moves, name).otherwise(F.col("partition"))),
                           [REST, name], change=f"split {name}")
    return read_partitions(spark, out, schema).select("reading_id", "sensor_id", "event_time", "temperature", "partition")


def _months_between(start: datetime, end: datetime, first: str, last: str) -> list[str]:
    """Partitions that can hold an instant of ``[start, end)``, whatever the zone."""
    month = (start - timedelta(days=1)).date().replace(day=1)
    names = []
    while month <= (end + timedelta(days=1)).date():
        names.append(month.strftime("y%Ym%m") if first <= month.strftime("%Y-%m") <= last else REST)
        month = _next_month(month)
    return names


def sensor_clock_correction(spark: SparkSession, base: str, sensor: int = 7, start: str = "2024-02-15T00:00:00",
                            until: str = "2024-03-15T00:00:00", shift_hours: float = 24, first: str = "2023-01",
                            last: str = "2024-12", zone: str = ZONE, out: str | None = None) -> DataFrame:
    """Move a sensor's event times in ``[start, until)`` by ``shift_hours`` of elapsed time; return the corrected rows.

    The table of monthly partitions at ``out`` is written first when there is none. Only months that can hold such
    rows are read, and only those that lose or gain one are written anew. A correction is made once: repeating it
    returns the rows of the first time.
    """
    out = out or work_path(spark, "sensor_clock_correction")
    write_months(spark, base, out, first, last, zone)
    schema = _schema(spark, base)
    a, b = instant(start), instant(until)
    change = f"clock of {sensor} from {a.isoformat()} until {b.isoformat()} by {shift_hours} h"
    listing = f"{out}/_corrected/{change.replace(':', '.').replace(' ', '_')}"
    columns = ["reading_id", "event_time", "old_partition", "partition"]
    wrong = (F.col("sensor_id") == sensor) & (F.col("event_time") >= F.lit(a)) & (F.col("event_time") < F.lit(b))
    moved = F.timestamp_micros(F.unix_micros("event_time") + F.lit(round(shift_hours * 3_600_000_000)))
    if not has_change(spark, out, change):
        found = read_partitions(spark, out, schema, _months_between(a, b, first, last)).where(wrong)
        corrected = (found.withColumnRenamed("partition", "old_partition").withColumn("event_time", moved)
                     .withColumn("partition", month_partition(F.col("event_time"), first, last, zone)).select(columns))
        write_table(corrected, listing)
        pairs = read_written(spark, listing, corrected.schema).select("old_partition", "partition").distinct().collect()
        touched = {name for pair in pairs for name in pair}
        if touched:
            rows = read_partitions(spark, out, schema, touched)
            time = F.when(wrong, moved).otherwise(F.col("event_time"))
            label = F.when(wrong, month_partition(moved, first, last, zone)).otherwise(F.col("partition"))
            replace_partitions(spark, out, rows.select(*[
                {"event_time": time, "partition": label}.get(c, F.col(c)).alias(c) for c in rows.columns]), touched, change)
    schema = "reading_id long, event_time timestamp, old_partition string, partition string"
    return spark.read.schema(schema).parquet(listing)


SENSOR_CLOCK_CORRECTION_SQL = """
WITH moved AS (SELECT reading_id, event_time AS old_time, event_time + INTERVAL 24 HOURS AS event_time
               FROM (SELECT reading_id, timezone('UTC', event_time) AS event_time FROM readings WHERE sensor_id = 7
                     AND event_time >= TIMESTAMPTZ '2024-02-15 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-03-15 00:00:00+00'))
SELECT reading_id, event_time,
       strftime(timezone('America/New_York', timezone('UTC', old_time)), 'y%Ym%m') AS old_partition,
       strftime(timezone('America/New_York', timezone('UTC', event_time)), 'y%Ym%m') AS partition
FROM moved
"""

PARTITION_SPLIT_DEFAULT_SQL = """
SELECT reading_id, sensor_id, event_time, temperature,
  CASE WHEN m BETWEEN DATE '2023-01-01' AND DATE '2024-07-01' THEN strftime(m, 'y%Ym%m') ELSE 'default' END AS partition
FROM (SELECT *, CAST(date_trunc('month', timezone('America/New_York', event_time)) AS DATE) AS m FROM readings)
"""
