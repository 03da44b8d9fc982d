"""Column profiles, table sizes and workload statistics.

Each profile is one aggregation pass per table (partial aggregation, so a
dominant value never loads one task); frequent values use a salted two-level
top-k instead of a single window per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relspark.functions.time import instant, local_date
from relspark.operators.ordering import top_k_per_group
from relspark.sources.tables import LAB_TABLES, read_table

STAFF_SCALAR_COLUMNS = ["emp_id", "name", "department", "salary", "employment_status", "manager_id", "hired_on"]

_ORDERABLE = (T.NumericType, T.DateType, T.TimestampType)


def column_profile(df: DataFrame, columns: list[str], top: int = 5, rsd: float = 0.01,
                   accuracy: int = 10000) -> DataFrame:
    """Per column: NULL share, approximate distinct count, top values and approximate quartiles."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs.append(F.count(c).alias(f"_nn_{c}"))
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"_nd_{c}"))
        if isinstance(types[c], _ORDERABLE):
            aggs.append(F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"_q_{c}"))
    stats = df.agg(*aggs)
    entries = []
    for c in columns:
        q = (F.transform(F.col(f"_q_{c}"), lambda x: x.cast("string"))
             if isinstance(types[c], _ORDERABLE) else F.lit(None).cast("array<string>"))
        entries.append(F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col("_rows") == 0, F.lit(None))
             .otherwise((F.col("_rows") - F.col(f"_nn_{c}")) / F.col("_rows")).cast("double").alias("null_frac"),
            F.col(f"_nd_{c}").cast("long").alias("n_distinct"),
            q.alias("quartiles")))
    summary = stats.select(F.inline(F.array(*entries)))

    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_e")).select("_e.*").where(F.col("value").isNotNull())
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    best = top_k_per_group(counts, ["column_name"], [F.col("count").desc(), F.col("value").asc()],
                           top, salt_cols=["value"], out="_pos")
    tops = best.groupBy("column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "value", "count"))),
                    lambda s: F.struct(s["value"].alias("value"), s["count"].alias("count"))).alias("top_values"))
    return (summary.join(tops, "column_name", "left")
            .select("column_name", "null_frac", "n_distinct",
                    F.coalesce(F.col("top_values"),
                               F.array().cast("array<struct<value:string,count:bigint>>")).alias("top_values"),
                    "quartiles"))


def staff_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of every scalar staff column."""
    return column_profile(read_table(spark, base, "staff"), STAFF_SCALAR_COLUMNS)


def _value_bytes(c: str, dt: T.DataType):
    col = F.col(c)
    fixed = {T.LongType: 8, T.IntegerType: 4, T.ShortType: 2, T.ByteType: 1, T.DoubleType: 8,
             T.FloatType: 4, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8, T.BooleanType: 1}
    for t, n in fixed.items():
        if isinstance(dt, t):
            return F.when(col.isNotNull(), F.lit(n))
    if isinstance(dt, T.DecimalType):
        return F.when(col.isNotNull(), F.lit(8 if dt.precision <= 18 else 16))
    if isinstance(dt, T.StringType):
        return F.octet_length(col)
    if isinstance(dt, T.BinaryType):
        return F.octet_length(col)
    return F.octet_length(F.to_json(col))


def size_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, non-NULL values and data bytes per column, plus a whole-table row."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        aggs += [F.count(f.name).alias(f"_nn_{f.name}"),
                 F.coalesce(F.sum(_value_bytes(f.name, f.dataType)), F.lit(0)).cast("long").alias(f"_b_{f.name}")]
    stats = df.agg(*aggs)
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
                        F.col("_rows").alias("rows"), F.col(f"_nn_{f.name}").cast("long").alias("non_null"),
                        F.col(f"_b_{f.name}").alias("bytes")) for f in fields]
    total = sum((F.col(f"_b_{f.name}") for f in fields), F.lit(0))
    entries.append(F.struct(F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("column_name"),
                            F.col("_rows").alias("rows"), F.col("_rows").cast("long").alias("non_null"),
                            total.cast("long").alias("bytes")))
    return stats.select(F.inline(F.array(*entries)))


def table_size_profile(spark: SparkSession, base: str, tables: list[str] | None = None) -> DataFrame:
    """Rows and data bytes per column and per table (column_name NULL) for the lab tables."""
    tables = list(LAB_TABLES) if tables is None else tables
    parts = [size_profile(read_table(spark, base, t), t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def statement_workload_profile(spark: SparkSession, base: str) -> DataFrame:
    """Calls, rows and execution-time statistics per user and exact statement text."""
    log = read_table(spark, base, "statement_log")
    return log.groupBy("userid", "query").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("rows").alias("rows"),
        F.sum("exec_ms").alias("total_ms"), F.min("exec_ms").alias("min_ms"), F.max("exec_ms").alias("max_ms"),
        F.avg("exec_ms").alias("mean_ms"), F.stddev_pop("exec_ms").alias("stddev_ms"))


STATEMENT_WORKLOAD_PROFILE_SQL = """
SELECT userid, query, count(*) AS calls, sum(rows) AS rows, sum(exec_ms) AS total_ms,
       min(exec_ms) AS min_ms, max(exec_ms) AS max_ms, avg(exec_ms) AS mean_ms, stddev_pop(exec_ms) AS stddev_ms
FROM statement_log GROUP BY userid, query
"""


def statement_daily_counts_zone(spark: SparkSession, base: str, zone: str = "Asia/Tokyo") -> DataFrame:
    """Statements and total execution time per local calendar day in ``zone``."""
    log = read_table(spark, base, "statement_log")
    return (log.groupBy(local_date(F.col("started_at"), zone).alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("exec_ms").alias("total_ms")))


STATEMENT_DAILY_COUNTS_ZONE_SQL = """
SELECT CAST(timezone('Asia/Tokyo', started_at) AS DATE) AS day, count(*) AS calls, sum(exec_ms) AS total_ms
FROM statement_log GROUP BY 1
"""


def statements_trailing_window(spark: SparkSession, base: str, at: str = "2024-12-31 00:00:00",
                               length_days: int = 7) -> DataFrame:
    """Statements started in ``[at - length, at)``; ``at`` is read as UTC."""
    log = read_table(spark, base, "statement_log")
    end = F.lit(instant(at))
    start = end - F.make_dt_interval(F.lit(length_days))
    return log.where((F.col("started_at") >= start) & (F.col("started_at") < end)).select("call_id", "started_at")


STATEMENTS_TRAILING_WINDOW_SQL = """
SELECT call_id, started_at FROM statement_log
WHERE started_at >= TIMESTAMPTZ '2024-12-31 00:00:00+00' - INTERVAL 7 DAY
  AND started_at < TIMESTAMPTZ '2024-12-31 00:00:00+00'
"""


def statement_log_page(spark: SparkSession, base: str, page: int = 3, page_size: int = 50) -> DataFrame:
    """One page of the statement log in start order (ties by call id), pages numbered from 1.

    Every task hands on its first rows up to the end of the page only.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be positive")
    skipped = (page - 1) * page_size
    log = read_table(spark, base, "statement_log").select("call_id", "userid", "started_at", "exec_ms")
    rows = log.orderBy("started_at", "call_id").offset(skipped).limit(page_size)
    position = F.row_number().over(Window.orderBy("started_at", "call_id")) + skipped  # over one page
    return rows.select(position.cast("long").alias("position"), *log.columns)


STATEMENT_LOG_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY started_at, call_id) AS position, call_id, userid, started_at, exec_ms
FROM statement_log ORDER BY started_at, call_id LIMIT 50 OFFSET 100
"""
