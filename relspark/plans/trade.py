"""Revenue between nations, from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.operators.ordering import broadcast_if_small
from relspark.sources.tables import read_table


def trade_lane_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Lines and revenue between every seller and buyer nation, with their regions.

    A line counts when its order, customer, supplier and both nations exist. Lines are summed by nation keys
    first; names are attached to the few sums.
    """
    table = lambda name: read_table(spark, base, name)
    buyers = table("orders").select("o_orderkey", F.col("o_custkey").alias("c_custkey")).join(
        table("customer").select("c_custkey", F.col("c_nationkey").alias("buyer")), "c_custkey")
    sellers = table("supplier").select(F.col("s_suppkey").alias("l_suppkey"), F.col("s_nationkey").alias("seller"))
    sums = (table("lineitem").select("l_orderkey", "l_suppkey", "l_extendedprice")
            .join(broadcast_if_small(sellers), "l_suppkey")
            .join(buyers.select(F.col("o_orderkey").alias("l_orderkey"), "buyer"), "l_orderkey")
            .groupBy("seller", "buyer").agg(F.count(F.lit(1)).alias("lines"), F.sum("l_extendedprice").alias("revenue")))
    nations = table("nation").join(table("region"), F.col("n_regionkey") == F.col("r_regionkey"), "left")
    for side in ("seller", "buyer"):
        sums = sums.join(nations.select(F.col("n_nationkey").alias(side), F.col("r_name").alias(f"{side}_region"),
                                        F.col("n_name").alias(f"{side}_nation")), side)
    return sums.select("seller_region", "seller_nation", "buyer_region", "buyer_nation", "lines", "revenue")


TRADE_LANE_REVENUE_SQL = """
SELECT sr.r_name AS seller_region, s.n_name AS seller_nation, br.r_name AS buyer_region, b.n_name AS buyer_nation,
       count(*) AS lines, sum(l_extendedprice) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN supplier ON l_suppkey = s_suppkey JOIN nation s ON s_nationkey = s.n_nationkey
JOIN nation b ON c_nationkey = b.n_nationkey LEFT JOIN region sr ON s.n_regionkey = sr.r_regionkey
LEFT JOIN region br ON b.n_regionkey = br.r_regionkey GROUP BY 1, 2, 3, 4
"""
