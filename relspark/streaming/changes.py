"""Change-log streams: a validated clean log and a current replica per logged table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relspark.plans.changes import KEY, VALID_OPS, latest_state
from relspark.session import work_path
from relspark.sources.tables import SCHEMAS
from relspark.streaming.common import read_batches, read_stream, run_available, write_batch

LOG_SCHEMA = SCHEMAS["row_changes"]
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def ingest_change_log(spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``source`` into ``out/clean`` (one row per valid seq, by table) and ``out/quarantine``.

    Two queries share the source. The clean one drops replays with the
    stream's own deduplication state on ``seq`` (kept in its checkpoint), so
    a batch never rereads what earlier batches wrote; the other quarantines
    rows with an invalid op, values unchanged.
    """
    clean_path, bad_path = f"{out}/clean", f"{out}/quarantine"
    ckpt = checkpoint or f"{out}/_checkpoint"
    valid = F.col("op").isin(*VALID_OPS)
    stream = read_stream(spark, source, LOG_SCHEMA, max_files_per_trigger)
    run_available(stream.where(~valid | F.col("op").isNull()),
                  lambda batch, batch_id: write_batch(batch, bad_path, batch_id), f"{ckpt}/quarantine")
    run_available(stream.where(valid).dropDuplicates(["seq"]),
                  lambda batch, batch_id: write_batch(batch, clean_path, batch_id, partition_by=["table_name"]),
                  f"{ckpt}/clean")
    return read_batches(spark, clean_path, LOG_SCHEMA).select(*LOG_COLUMNS)


def change_log_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validated, replay-free change log from ``row_changes`` read as a stream."""
    out = out or work_path(spark, "change_log_ingest")
    return ingest_change_log(spark, f"{base}/row_changes.parquet", out)


CHANGE_LOG_INGEST_SQL = """
SELECT DISTINCT seq, table_name, op, a, b, c, changed_at, changed_by FROM row_changes WHERE op IN ('I', 'U', 'D')
"""

STATE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("a", T.IntegerType()),
    T.StructField("b", T.DateType()), T.StructField("c", T.StringType()),
    T.StructField("last_seq", T.LongType()), T.StructField("op", T.StringType())])


def replica_view(spark: SparkSession, path: str) -> DataFrame:
    """The current replica from the per-batch winners at ``path``: highest seq per key, deletes removed."""
    versions = read_batches(spark, path, STATE_SCHEMA)
    last = versions.groupBy(*KEY).agg(F.max(F.struct("last_seq", "op", "c")).alias("_m"))
    return (last.where(F.col("_m.op") != "D")
            .select(*KEY, F.col("_m.c").alias("c"), F.col("_m.last_seq").alias("last_seq")))


def maintain_replica(spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a replica of every logged table current from the change stream at ``source``.

    Each batch writes, per key it touches, the winning row or delete marker
    under its batch id; the replica is the highest ``seq`` per key over all
    batches, so late, repeated and out-of-order rows cannot change it and an
    old update never revives a deleted key.
    """
    path = f"{out}/versions"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(F.col("op").isin(*VALID_OPS))
        write_batch(latest_state(valid, keep_deletes=True), path, batch_id, partition_by=["table_name"])

    stream = read_stream(spark, source, LOG_SCHEMA, max_files_per_trigger)
    run_available(stream, on_batch, checkpoint or f"{out}/_checkpoint")
    return replica_view(spark, path)


def change_replica(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current copy of each logged table, maintained from ``row_changes`` read as a stream."""
    out = out or work_path(spark, "change_replica")
    return maintain_replica(spark, f"{base}/row_changes.parquet", out)


CHANGE_REPLICA_SQL = """
WITH v AS (SELECT DISTINCT seq, table_name, op, a, b, c FROM row_changes WHERE op IN ('I', 'U', 'D')),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, a, b ORDER BY seq DESC) AS rn FROM v)
SELECT table_name, a, b, c, seq AS last_seq FROM r WHERE rn = 1 AND op <> 'D'
"""
