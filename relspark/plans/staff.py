"""Jobs over ``staff`` (and ``rentals`` where staff are referenced).

Reporting lines are walked level by level (:mod:`relspark.operators.graph`);
ranks and quantile buckets use the bounded-task ordering helpers, so a single
department or manager holding most rows never lands in one task.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.operators.graph import reach, tree_sums
from relspark.operators.ordering import broadcast_if_small, ntile_of, number_rows, rank_rows, running_sums
from relspark.session import work_path
from relspark.sources.tables import read_table, read_written, write_table

KNOWN_STATUSES = ["employed", "unemployed", "retired", "on_leave"]


def management_pairs(staff: DataFrame) -> DataFrame:
    """``(emp_id, ancestor_id, level)`` for every manager above each employee.

    Follows ``manager_id`` while it names an existing employee; a chain stops
    before repeating a member, so loops end and nobody is their own ancestor.
    """
    ids = staff.select(F.col("emp_id").alias("mid"))
    edges = (staff.select(F.col("emp_id").alias("src"), F.col("manager_id").alias("dst"))
             .join(ids, F.col("dst") == F.col("mid"), "left_semi"))
    seeds = staff.select(F.col("emp_id").alias("root"), F.col("emp_id").alias("node"))
    walked = reach(edges, seeds)
    return (walked.where(F.col("depth") > 0)
            .select(F.col("root").alias("emp_id"), F.col("node").alias("ancestor_id"),
                    F.col("depth").cast("int").alias("level")))


def staff_management_chain(spark: SparkSession, base: str) -> DataFrame:
    """Every manager above each employee, with its level (1 = direct manager)."""
    staff = read_table(spark, base, "staff").select("emp_id", "manager_id")
    return management_pairs(staff)


STAFF_MANAGEMENT_CHAIN_SQL = """
WITH RECURSIVE e AS (
  SELECT s.emp_id, s.manager_id FROM staff s JOIN staff m ON m.emp_id = s.manager_id
), w(emp_id, ancestor_id, level, chain) AS (
  SELECT emp_id, manager_id, 1, [emp_id, manager_id] FROM e WHERE manager_id <> emp_id
  UNION ALL
  SELECT w.emp_id, e.manager_id, w.level + 1, list_append(w.chain, e.manager_id)
  FROM w JOIN e ON e.emp_id = w.ancestor_id
  WHERE NOT list_contains(w.chain, e.manager_id)
)
SELECT emp_id, ancestor_id, CAST(level AS INTEGER) AS level FROM w
"""


def org_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Headcount and salary total of each employee's whole reporting subtree,
    ranked among employees with the same ``manager_id``."""
    staff = read_table(spark, base, "staff").select("emp_id", "manager_id", "salary")
    totals = tree_sums(staff.select(F.col("emp_id").alias("id"), F.col("manager_id").alias("parent"),
                                    F.lit(1).cast("long").alias("headcount"),
                                    F.coalesce("salary", F.lit(0)).cast("decimal(20,2)").alias("salary_total")),
                       ["headcount", "salary_total"])
    rolled = (staff.select("emp_id", "manager_id")
              .join(totals, F.col("emp_id") == F.col("id")).drop("id"))
    ranked = rank_rows(rolled, ["salary_total"], [F.col("salary_total").desc()],
                       partition_by=["manager_id"], rank_out="sibling_rank")
    return ranked.select("emp_id", "manager_id", "headcount", "salary_total", "sibling_rank")


ORG_ROLLUP_SQL = """
WITH RECURSIVE e AS (
  SELECT s.emp_id, s.manager_id FROM staff s JOIN staff m ON m.emp_id = s.manager_id
), up(member, root) AS (
  SELECT emp_id, emp_id FROM staff
  UNION
  SELECT up.member, e.manager_id FROM up JOIN e ON e.emp_id = up.root
), t AS (
  SELECT up.root AS emp_id, count(*) AS headcount,
         CAST(coalesce(sum(s.salary), 0) AS DECIMAL(20,2)) AS salary_total
  FROM up JOIN staff s ON s.emp_id = up.member GROUP BY up.root
)
SELECT s.emp_id, s.manager_id, t.headcount, t.salary_total,
       CAST(rank() OVER (PARTITION BY s.manager_id ORDER BY t.salary_total DESC) AS INTEGER) AS sibling_rank
FROM staff s JOIN t USING (emp_id)
"""


def certified_staff(spark: SparkSession, base: str,
                    required: list[str] | None = None) -> DataFrame:
    """Staff whose certifications include every required one, with their distinct count."""
    required = ["ACSP", "CISSP"] if required is None else required
    staff = read_table(spark, base, "staff").select("emp_id", "certifications")
    certs = F.col("certifications")
    has_all = F.forall(F.array(*[F.lit(r) for r in required]), lambda r: F.array_contains(certs, r)) \
        if required else F.lit(True)
    return (staff.where(certs.isNotNull() & F.coalesce(has_all, F.lit(False)))
            .select("emp_id",
                    F.size(F.array_distinct(F.filter(certs, lambda x: x.isNotNull()))).cast("int")
                    .alias("cert_count")))


CERTIFIED_STAFF_SQL = """
SELECT emp_id, CAST(len(list_distinct(list_filter(certifications, lambda x: x IS NOT NULL))) AS INTEGER) AS cert_count
FROM staff
WHERE certifications IS NOT NULL
  AND list_contains(certifications, 'ACSP') AND list_contains(certifications, 'CISSP')
"""


def _mean_cents(total: Column, n: Column) -> Column:
    """``total / n`` of a decimal sum, rounded once, half away from zero, to cents."""
    cents = (total * 100).cast("decimal(30,0)")
    halves = F.abs(cents).cast("long") * 2 + n
    rounded = (halves - F.pmod(halves, F.nullif(n * 2, F.lit(0)))) / (n * 2)
    return ((F.signum(cents.cast("double")) * rounded).cast("decimal(16,0)") / 100).cast("decimal(14,2)")


def staff_department_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Salary count, total and rounded mean per department, plus a grand total row."""
    staff = read_table(spark, base, "staff").select("department", "salary")
    rolled = staff.rollup("department").agg(
        F.count("salary").alias("n"),
        F.sum("salary").cast("decimal(20,2)").alias("total"),
        _mean_cents(F.sum("salary"), F.count("salary")).alias("avg_salary"),
        F.grouping("department").alias("_g"))
    return rolled.select("department", (F.col("_g") == 1).alias("is_total"), "n", "total", "avg_salary")


STAFF_DEPARTMENT_ROLLUP_SQL = """
SELECT department, grouping(department) = 1 AS is_total, count(salary) AS n,
       CAST(sum(salary) AS DECIMAL(20,2)) AS total,
       CAST(sign(sum(salary)) * ((2 * abs(CAST(sum(salary) * 100 AS BIGINT)) + count(salary)) // (2 * count(salary))) / 100
            AS DECIMAL(14,2)) AS avg_salary
FROM staff GROUP BY ROLLUP (department)
"""


def salary_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Rank by salary (descending, NULL last) within department and company-wide."""
    staff = read_table(spark, base, "staff").select("emp_id", "department", "salary")
    order = [F.col("salary").desc_nulls_last()]
    ranked = rank_rows(staff, ["salary"], order, partition_by=["department"],
                       rank_out="dept_rank", dense_out="dept_dense")
    ranked = rank_rows(ranked, ["salary"], order, rank_out="global_rank")
    return ranked.select("emp_id", "department", "salary", "dept_rank", "dept_dense", "global_rank")


SALARY_RANKS_SQL = """
SELECT emp_id, department, salary,
  CAST(rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS INTEGER) AS dept_rank,
  CAST(dense_rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS INTEGER) AS dept_dense,
  CAST(rank() OVER (ORDER BY salary DESC NULLS LAST) AS INTEGER) AS global_rank
FROM staff
"""


def salary_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Percent rank, cumulative share and quartile of every non-NULL salary."""
    staff = read_table(spark, base, "staff").select("emp_id", "salary").where(F.col("salary").isNotNull())
    n = staff.count()
    counts = staff.groupBy("salary").agg(F.count(F.lit(1)).alias("_n"))
    cum = running_sums(counts, [F.col("salary").asc()], ["_n"])
    cum = cum.select("salary", (F.col("_n_cum") - F.col("_n") + 1).alias("_rank"), F.col("_n_cum").alias("_upto"))
    numbered = number_rows(staff, [F.col("salary").asc(), F.col("emp_id").asc()], out="_rn")
    denom = float(max(n - 1, 1))
    return (numbered.join(cum, "salary")
            .select("emp_id",
                    (F.when(F.lit(n) <= 1, F.lit(0.0))
                     .otherwise((F.col("_rank") - 1) / F.lit(denom))).cast("double").alias("percent_rank"),
                    (F.col("_upto") / F.lit(float(n))).cast("double").alias("cume_dist"),
                    ntile_of(F.col("_rn"), F.lit(n), 4).alias("quartile")))


SALARY_DISTRIBUTION_SQL = """
SELECT emp_id,
  percent_rank() OVER (ORDER BY salary) AS percent_rank,
  cume_dist() OVER (ORDER BY salary) AS cume_dist,
  CAST(ntile(4) OVER (ORDER BY salary, emp_id) AS INTEGER) AS quartile
FROM staff WHERE salary IS NOT NULL
"""


def salary_compare_department(spark: SparkSession, base: str) -> DataFrame:
    """Each salary's share of its department total and distance from the department mean."""
    staff = (read_table(spark, base, "staff").select("emp_id", "department", "salary")
             .where(F.col("salary").isNotNull()))
    dept = staff.groupBy("department").agg(
        F.sum("salary").alias("_t"), (F.sum("salary").cast("double") / F.count(F.lit(1))).alias("_m"))
    dept = broadcast_if_small(dept.withColumnRenamed("department", "_d"))
    joined = staff.join(dept, staff["department"].eqNullSafe(dept["_d"]))
    return joined.select(
        "emp_id",
        F.when(F.col("_t") == 0, F.lit(None))
         .otherwise(F.col("salary").cast("double") / F.col("_t").cast("double")).alias("share"),
        (F.col("salary").cast("double") - F.col("_m")).alias("diff_from_avg"))


SALARY_COMPARE_DEPARTMENT_SQL = """
SELECT emp_id,
  CASE WHEN sum(salary) OVER w = 0 THEN NULL
       ELSE CAST(salary AS DOUBLE) / CAST(sum(salary) OVER w AS DOUBLE) END AS share,
  CAST(salary AS DOUBLE) - CAST(avg(salary) OVER w AS DOUBLE) AS diff_from_avg
FROM staff WHERE salary IS NOT NULL
WINDOW w AS (PARTITION BY department)
"""


def rule_failures(staff: DataFrame, hired_before: date = date(2025, 1, 1)) -> DataFrame:
    """Adds ``failed``: the broken rule names in rule order. A NULL test passes."""
    rules = [
        ("salary_positive", F.col("salary") > 0),
        ("status_known", F.col("employment_status").isin(*KNOWN_STATUSES)),
        ("name_present", F.col("name").isNotNull() & (F.trim(F.col("name")) != "")),
        ("hired_past", F.col("hired_on") <= F.lit(hired_before)),
    ]
    flags = F.array(*[F.when(test == F.lit(False), F.lit(name)) for name, test in rules])
    return staff.withColumn("failed", F.filter(flags, lambda x: x.isNotNull()))


def staff_rule_audit(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Split staff into accepted and rejected rows with every failed rule; both are written."""
    out = out or work_path(spark, "staff_rule_audit")
    checked = rule_failures(read_table(spark, base, "staff"))
    checked = checked.withColumn("accepted", F.size("failed") == 0)
    write_table(checked.where("accepted").drop("accepted", "failed"), f"{out}/accepted")
    write_table(checked.where("NOT accepted").drop("accepted"), f"{out}/rejected")
    acc = read_written(spark, f"{out}/accepted").select(
        "emp_id", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("failed"))
    rej = read_written(spark, f"{out}/rejected").select("emp_id", F.lit(False).alias("accepted"), "failed")
    return acc.unionByName(rej)


STAFF_RULE_AUDIT_SQL = """
SELECT emp_id, len(failed) = 0 AS accepted, failed FROM (
  SELECT emp_id, list_filter([
    CASE WHEN salary > 0 IS FALSE THEN 'salary_positive' END,
    CASE WHEN employment_status IN ('employed','unemployed','retired','on_leave') IS FALSE THEN 'status_known' END,
    CASE WHEN (name IS NOT NULL AND trim(name) <> '') IS FALSE THEN 'name_present' END,
    CASE WHEN hired_on <= DATE '2025-01-01' IS FALSE THEN 'hired_past' END], lambda x: x IS NOT NULL) AS failed
  FROM staff)
"""


def staff_reference_audit(spark: SparkSession, base: str) -> DataFrame:
    """Manager and rental staff references that name no employee."""
    staff = read_table(spark, base, "staff")
    rentals = read_table(spark, base, "rentals")
    ids = staff.select(F.col("emp_id").alias("_id"))
    mgr = (staff.where(F.col("manager_id").isNotNull())
           .join(ids, F.col("manager_id") == F.col("_id"), "left_anti")
           .select(F.lit("staff.manager_id").alias("source"), F.col("emp_id").alias("row_id"),
                   F.col("manager_id").alias("missing_id")))
    rent = (rentals.where(F.col("staff_id").isNotNull())
            .join(ids, F.col("staff_id") == F.col("_id"), "left_anti")
            .select(F.lit("rentals.staff_id").alias("source"), F.col("rental_id").alias("row_id"),
                    F.col("staff_id").alias("missing_id")))
    return mgr.unionByName(rent)


STAFF_REFERENCE_AUDIT_SQL = """
SELECT 'staff.manager_id' AS source, emp_id AS row_id, manager_id AS missing_id FROM staff s
WHERE manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff m WHERE m.emp_id = s.manager_id)
UNION ALL
SELECT 'rentals.staff_id', rental_id, staff_id FROM rentals r
WHERE staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff m WHERE m.emp_id = r.staff_id)
"""


def status_partition(status) -> "F.Column":
    """List partitioning of employment status; NULL is listed under 'inactive'."""
    return (F.when(status.isin("employed", "on_leave"), F.lit("active"))
            .when(status.isin("unemployed", "retired") | status.isNull(), F.lit("inactive"))
            .otherwise(F.lit("default")))


def staff_status_partitions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Route staff to list partitions by status and write the table partitioned by them."""
    out = out or work_path(spark, "staff_status_partitions")
    staff = read_table(spark, base, "staff")
    labelled = staff.withColumn("partition", status_partition(F.col("employment_status")))
    write_table(labelled, out, partition_by=["partition"])
    back = read_written(spark, out, labelled.schema)
    return back.select("emp_id", "employment_status", "partition")


STAFF_STATUS_PARTITIONS_SQL = """
SELECT emp_id, employment_status,
  CASE WHEN employment_status IN ('employed','on_leave') THEN 'active'
       WHEN employment_status IN ('unemployed','retired') OR employment_status IS NULL THEN 'inactive'
       ELSE 'default' END AS partition
FROM staff
"""


def staff_offboard_cascade(spark: SparkSession, base: str, user: str = "offboarding",
                           run_time: datetime | None = None, out: str | None = None) -> DataFrame:
    """Delete retired staff and their rentals; archive the deleted keys with time and user.

    Writes ``archive``, ``staff`` (remaining) and ``rentals`` (remaining) under ``out``.
    """
    out = out or work_path(spark, "staff_offboard_cascade")
    run_time = run_time or datetime.now(timezone.utc)
    staff = read_table(spark, base, "staff")
    rentals = read_table(spark, base, "rentals")
    retired = F.coalesce(F.col("employment_status") == "retired", F.lit(False))
    gone = staff.where(retired).select("emp_id")
    gone_rentals = rentals.join(gone, rentals["staff_id"] == gone["emp_id"], "left_semi")
    archive = (gone.select(F.lit("staff").alias("source"), F.col("emp_id").alias("row_id"))
               .unionByName(gone_rentals.select(F.lit("rentals").alias("source"),
                                                F.col("rental_id").alias("row_id")))
               .withColumn("deleted_at", F.lit(run_time).cast("timestamp"))
               .withColumn("deleted_by", F.lit(user)))
    write_table(archive, f"{out}/archive")
    write_table(staff.where(~retired), f"{out}/staff")
    write_table(rentals.join(gone, rentals["staff_id"] == gone["emp_id"], "left_anti"), f"{out}/rentals")
    return read_written(spark, f"{out}/archive").select("source", "row_id", "deleted_at", "deleted_by")


def hash_partition(key, modulus: int) -> "F.Column":
    """Hash partition number ``0..modulus-1`` of ``key``; a NULL key goes to partition 0."""
    return F.when(key.isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(key), F.lit(modulus))).cast("int")


def staff_hash_partitions(spark: SparkSession, base: str, modulus: int = 4, out: str | None = None) -> DataFrame:
    """Spread staff rows over ``modulus`` hash partitions of ``manager_id`` and report each partition.

    The table is written partitioned by the remainder; the job returns the
    rows and distinct keys of every partition, read back from what it wrote.
    """
    if modulus <= 0:
        raise ValueError("modulus must be positive")
    out = out or work_path(spark, "staff_hash_partitions")
    staff = read_table(spark, base, "staff")
    labelled = staff.withColumn("remainder", hash_partition(F.col("manager_id"), modulus))
    write_table(labelled, out, partition_by=["remainder"])
    back = read_written(spark, out, labelled.schema)
    return back.groupBy("remainder").agg(F.count(F.lit(1)).alias("rows"),
                                         F.countDistinct("manager_id").alias("keys"))


def staff_team_rosters(spark: SparkSession, base: str) -> DataFrame:
    """Number and names of every manager's direct reports, the names joined in employee order."""
    team = read_table(spark, base, "staff").where("manager_id is not null")
    return team.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("team_size"),
        F.expr("listagg(name, ', ') WITHIN GROUP (ORDER BY emp_id)").alias("roster"))


STAFF_TEAM_ROSTERS_SQL = """
SELECT manager_id, count(*) AS team_size, string_agg(name, ', ' ORDER BY emp_id) AS roster
FROM staff WHERE manager_id IS NOT NULL GROUP BY 1
"""
