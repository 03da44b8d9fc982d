"""Jobs over the two snapshots of the stock list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.sources.tables import read_table

LISTED = ["item", "shelf", "qty", "price", "counted_on", "marks"]


def table_diff(spark: SparkSession, base: str) -> DataFrame:
    """Rows that the snapshots ``before`` and ``after`` hold a different number of times, with both counts.

    The stock list has no key, so equal rows are counted in one aggregate; NULLs are equal to each other.
    """
    held = lambda snapshot: F.count(F.when(F.col("snapshot") == snapshot, 1)).alias(f"{snapshot}_count")
    return (read_table(spark, base, "stock_snapshots").groupBy(*LISTED).agg(held("before"), held("after"))
            .where("before_count <> after_count"))


TABLE_DIFF_SQL = """
SELECT item, shelf, qty, price, counted_on, marks,
       count(*) FILTER (snapshot = 'before') AS before_count, count(*) FILTER (snapshot = 'after') AS after_count
FROM stock_snapshots GROUP BY ALL HAVING before_count <> after_count
"""
