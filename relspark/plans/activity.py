"""One activity record per employee, from tables stored in parts by employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.session import work_path
from relspark.sources.buckets import write_buckets
from relspark.sources.tables import read_table

BUCKETS = 64


def staff_activity_totals(spark: SparkSession, base: str, buckets: int = BUCKETS, out: str | None = None) -> DataFrame:
    """Rentals, cars, fees and training reports of every employee, with or without any.

    The three tables are stored whole in ``buckets`` parts by employee. Each is then reduced to one row per employee and
    joined part by part, without another shuffle. Reducing first keeps rentals and reports from multiplying each
    other, and an employee with very many rentals costs a task time but no memory.
    """
    out = out or work_path(spark, "staff_activity_totals")
    stored = {name: write_buckets(read_table(spark, base, name), f"{out}/{name}", key, buckets)
              for name, key in (("staff", "emp_id"), ("rentals", "staff_id"), ("training_reports", "emp_id"))}
    per_car = (stored["rentals"].where("staff_id is not null").groupBy("staff_id", "car_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("fee").alias("fee")))
    rented = per_car.groupBy("staff_id").agg(F.sum("n").alias("rentals"), F.count(F.lit(1)).alias("cars"),
                                             F.sum("fee").cast("decimal(20,2)").alias("fees"))
    trained = (stored["training_reports"].where("emp_id is not null").groupBy("emp_id")
               .agg(F.count(F.lit(1)).alias("reports"), F.max("sent_at").alias("last_report")))
    staff = stored["staff"].select("emp_id")
    return (staff.join(rented.hint("merge"), F.col("emp_id") == F.col("staff_id"), "left")
            .join(trained.hint("merge"), "emp_id", "left")
            .select("emp_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rentals", "cars")], "fees",
                    F.coalesce("reports", F.lit(0)).alias("reports"), "last_report"))


STAFF_ACTIVITY_TOTALS_SQL = """
WITH r AS (SELECT staff_id, count(*) AS rentals, count(DISTINCT car_id) AS cars, CAST(sum(fee) AS DECIMAL(20,2)) AS fees
           FROM rentals GROUP BY staff_id),
t AS (SELECT emp_id, count(*) AS reports, max(sent_at) AS last_report FROM training_reports GROUP BY emp_id)
SELECT s.emp_id, coalesce(rentals, 0) AS rentals, coalesce(cars, 0) AS cars, fees, coalesce(reports, 0) AS reports, last_report
FROM staff s LEFT JOIN r ON r.staff_id = s.emp_id LEFT JOIN t ON t.emp_id = s.emp_id
"""
