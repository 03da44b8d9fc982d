"""Reading the lab tables and writing job outputs.

Every table is one Parquet dataset ``{base}/{name}.parquet``. Reads declare the
expected schema so a drifted file fails loudly instead of being re-inferred;
column pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "staff": T.StructType([
        T.StructField("emp_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("salary", T.DecimalType(10, 2)),
        T.StructField("employment_status", T.StringType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("hired_on", T.DateType()),
        T.StructField("certifications", T.ArrayType(T.StringType())),
        T.StructField("license", T.StructType([
            T.StructField("state", T.StringType()),
            T.StructField("id", T.IntegerType()),
            T.StructField("valid_until", T.DateType()),
        ])),
        T.StructField("profile", T.StringType()),
    ]),
    "part_links": T.StructType([
        T.StructField("link_id", T.LongType()),
        T.StructField("parent_part_no", T.LongType()),
        T.StructField("part_no", T.LongType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
    ]),
    "rentals": T.StructType([
        T.StructField("rental_id", T.LongType()),
        T.StructField("car_id", T.LongType()),
        T.StructField("staff_id", T.LongType()),
        T.StructField("time_span", T.StructType([
            T.StructField("lo", TS), T.StructField("hi", TS)])),
        T.StructField("pickup", T.StructType([
            T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])),
        T.StructField("client_ip", T.StringType()),
        T.StructField("fee", T.DecimalType(10, 2)),
    ]),
    "readings": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("event_time", TS),
        T.StructField("received_at", TS),
        T.StructField("temperature", T.DecimalType(5, 2)),
        T.StructField("band", T.StructType([
            T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())])),
    ]),
    "row_changes": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("a", T.IntegerType()),
        T.StructField("b", T.DateType()),
        T.StructField("c", T.StringType()),
        T.StructField("changed_at", TS),
        T.StructField("changed_by", T.StringType()),
    ]),
    "tags": T.StructType([
        T.StructField("tag_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "tag_requests": T.StructType([
        T.StructField("req_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("requested_at", TS),
    ]),
    "fortune_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("source", T.StringType()),
    ]),
    "printer_docs": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("doc", T.StringType()),
    ]),
    "category_paths": T.StructType([
        T.StructField("node_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("alt_paths", T.ArrayType(T.StringType())),
        T.StructField("item_count", T.IntegerType()),
    ]),
    "statement_log": T.StructType([
        T.StructField("call_id", T.LongType()),
        T.StructField("userid", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("started_at", TS),
        T.StructField("exec_ms", T.DoubleType()),
        T.StructField("rows", T.LongType()),
    ]),
    "lock_requests": T.StructType([
        T.StructField("req_id", T.LongType()),
        T.StructField("pid", T.LongType()),
        T.StructField("lock_type", T.StringType()),
        T.StructField("relname", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("tuple", T.IntegerType()),
        T.StructField("xid", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("granted", T.BooleanType()),
        T.StructField("requested_at", TS),
    ]),
}

LAB_TABLES = tuple(SCHEMAS)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read lab table ``name`` from folder ``base`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path``, optionally partitioned; returns the path.

    The rows of a partition are first brought together, in several tasks when they are many. Otherwise every task
    would write a small file into every partition.
    """
    w = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read back a table written by :func:`write_table` (partition columns included)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def with_default(schema: T.StructType, name: str, kind: T.DataType, default: str) -> T.StructType:
    """``schema`` with an added column; files written before the column existed read as ``default``, an SQL literal.

    A NULL stored in a newer file stays NULL, and no file is rewritten.
    """
    note = {"CURRENT_DEFAULT": default, "EXISTS_DEFAULT": default}
    return T.StructType([*(f for f in schema if f.name != name), T.StructField(name, kind, True, note)])
