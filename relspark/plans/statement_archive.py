"""The statement log as a stored table whose columns change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relspark.functions.time import instant
from relspark.session import work_path
from relspark.sources.tables import read_table, read_written, with_default, write_table


def statement_log_add_column(spark: SparkSession, base: str, since: str = "2024-01-01T00:00:00", fill: int = 0,
                             out: str | None = None) -> DataFrame:
    """Store the log with the column ``rows`` from ``since`` on only, and read old and new calls as one table.

    Calls before ``since`` are stored without the column and read with ``fill`` in it. Their files aren't rewritten:
    the default is part of the schema that the table is read with. Files may order their columns as they like.
    """
    out = out or work_path(spark, "statement_log")
    log = read_table(spark, base, "statement_log")
    old = log.where(F.col("started_at") < F.lit(instant(since))).drop("rows")
    write_table(old, out)
    new = log.where(F.col("started_at") >= F.lit(instant(since)))
    write_table(new.select(*reversed(new.columns)), out, mode="append")
    return read_written(spark, out, with_default(old.schema, "rows", T.LongType(), str(int(fill))))


STATEMENT_LOG_ADD_COLUMN_SQL = """
SELECT call_id, userid, query, started_at, exec_ms,
       CASE WHEN started_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN rows ELSE 0 END AS rows
FROM statement_log
"""
