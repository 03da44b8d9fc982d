"""Revenue rolled up a part hierarchy derived from part keys, over ``part`` and ``lineitem``.

The catalog arranges parts in a tree by key: the parent of part ``k > 0`` is
``(k - 1) div 4``. Line revenue is summed per part in integer cents, then handed
up the tree from the leaves, and the totals are ranked among siblings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.operators.graph import tree_sums
from relspark.operators.ordering import rank_rows
from relspark.sources.tables import read_table

FANOUT = 4


def part_parent(key) -> "F.Column":
    return F.when(key > 0, F.floor((key - 1) / F.lit(FANOUT)).cast("long"))


def part_revenue_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per part: parts in its subtree, their total revenue in cents, and its rank among siblings."""
    parts = read_table(spark, base, "part").select(F.col("p_partkey").alias("part_key"))
    parts = parts.withColumn("parent_key", part_parent(F.col("part_key")))
    lines = read_table(spark, base, "lineitem").select("l_partkey", "l_extendedprice")
    revenue = lines.groupBy(F.col("l_partkey").alias("part_key")).agg(
        F.sum(F.round(F.col("l_extendedprice") * 100).cast("long")).alias("_cents"))
    nodes = parts.join(revenue, "part_key", "left").select(
        F.col("part_key").alias("id"), F.col("parent_key").alias("parent"), F.lit(1).cast("long").alias("subtree_parts"),
        F.coalesce("_cents", F.lit(0)).alias("revenue_cents"))
    totals = tree_sums(nodes, ["subtree_parts", "revenue_cents"]).withColumnRenamed("id", "part_key")
    rolled = parts.join(totals, "part_key")
    ranked = rank_rows(rolled, ["revenue_cents"], [F.col("revenue_cents").desc()], partition_by=["parent_key"],
                       rank_out="sibling_rank")
    return ranked.select("part_key", "parent_key", "subtree_parts", "revenue_cents", "sibling_rank")


PART_REVENUE_ROLLUP_SQL = """
WITH RECURSIVE p AS (SELECT p_partkey AS k, CASE WHEN p_partkey > 0 THEN (p_partkey - 1) // 4 END AS parent FROM part),
e AS (SELECT c.parent AS src, c.k AS dst FROM p c JOIN p a ON a.k = c.parent),
w(root, node) AS (SELECT k, k FROM p UNION ALL SELECT w.root, e.dst FROM w JOIN e ON e.src = w.node),
r AS (SELECT l_partkey AS node, sum(CAST(round(l_extendedprice * 100) AS BIGINT)) AS cents FROM lineitem GROUP BY 1),
t AS (SELECT w.root AS k, count(*) AS subtree_parts, CAST(coalesce(sum(r.cents), 0) AS BIGINT) AS revenue_cents
      FROM w LEFT JOIN r USING (node) GROUP BY w.root)
SELECT p.k AS part_key, p.parent AS parent_key, t.subtree_parts, t.revenue_cents,
  CAST(rank() OVER (PARTITION BY p.parent ORDER BY t.revenue_cents DESC) AS INTEGER) AS sibling_rank
FROM p JOIN t USING (k)
"""
