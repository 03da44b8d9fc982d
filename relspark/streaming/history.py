"""The full history of every logged row, kept current from the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relspark.operators.ordering import broadcast_if_small, neighbor_values
from relspark.plans.changes import KEY, VALID_OPS
from relspark.session import work_path
from relspark.streaming.changes import LOG_SCHEMA
from relspark.streaming.common import earlier_batches, read_batches, read_stream, run_available, write_batch

CHANGE = [*KEY, "c", "op", "seq", "changed_at"]
STORED = T.StructType([*[LOG_SCHEMA[c] for c in CHANGE], T.StructField("to_seq", T.LongType()),
                       T.StructField("valid_to", T.TimestampType()), T.StructField("batch_id", T.LongType())])


def newest_rows(stored: DataFrame) -> DataFrame:
    """Every change as the last batch that wrote it left it."""
    rest = [f.name for f in STORED if f.name not in ("seq", "batch_id")]
    return stored.groupBy("seq").agg(F.max_by(F.struct(*rest), "batch_id").alias("r")).select("seq", "r.*")


def maintain_history(spark: SparkSession, source: str, out: str, checkpoint: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each version of every logged row with the changes that start and end it.

    A batch takes the earlier changes of the keys it touches, puts its own among them in ``seq`` order and writes those
    keys' changes anew under its batch id, each with the one that follows. A late change so ends the version it falls
    into. A repeated batch replaces what it wrote, and a restart goes on where the stream's checkpoint stands.
    """
    path = f"{out}/changes"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("op").isin(*VALID_OPS)).select(CHANGE)
        earlier = earlier_batches(batch.sparkSession, path, T.StructType(STORED.fields[:-1]), batch_id)
        if earlier is not None:
            touched = rows.select(*[F.col(k).alias(f"_{k}") for k in KEY]).distinct()
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY]
            rows = newest_rows(earlier).join(broadcast_if_small(touched), same, "left_semi").select(CHANGE).unionByName(rows)
        ordered = neighbor_values(rows.dropDuplicates(["seq"]), KEY, [F.asc("seq")], ["seq", "changed_at"], before=0, after=1)
        write_batch(ordered.withColumnsRenamed({"seq_lead1": "to_seq", "changed_at_lead1": "valid_to"}), path, batch_id)

    run_available(read_stream(spark, source, LOG_SCHEMA, max_files_per_trigger), on_batch, checkpoint or f"{out}/_checkpoint")
    return (newest_rows(read_batches(spark, path, STORED)).where("op <> 'D'")
            .select(*KEY, "c", F.col("seq").alias("from_seq"), F.col("changed_at").alias("valid_from"), "to_seq", "valid_to"))


def change_row_history(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every value each logged row held and when, maintained from ``row_changes`` read as a stream."""
    return maintain_history(spark, f"{base}/row_changes.parquet", out or work_path(spark, "change_row_history"))


CHANGE_ROW_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT seq, table_name, op, a, b, c, changed_at FROM row_changes WHERE op IN ('I', 'U', 'D')),
r AS (SELECT table_name, a, b, c, op, seq AS from_seq, changed_at AS valid_from,
        lead(seq) OVER w AS to_seq, lead(changed_at) OVER w AS valid_to
      FROM v WINDOW w AS (PARTITION BY table_name, a, b ORDER BY seq))
SELECT table_name, a, b, c, from_seq, valid_from, to_seq, valid_to FROM r WHERE op <> 'D'
"""
