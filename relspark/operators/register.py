"""A stored table with one row per key that takes batches: changed rows are updated, missing ones inserted.

Each state of the table is a folder of its own, ``version=1``, ``version=2`` and so on. A batch first writes the rows
it changes, then the next state. A state counts once its write is complete, so a job that stops halfway leaves the
earlier state in force and can simply run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.sources.fs import exists, list_dirs
from relspark.sources.tables import read_written, write_table


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The ``values`` of the row with the greatest ``order`` of every key, by partial aggregates."""
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[v].alias(v) for v in values])


def latest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest complete state; 0 when there is none."""
    numbers = [int(name.split("=")[1]) for name in list_dirs(spark, path) if name.startswith("version=")]
    return max((n for n in numbers if exists(spark, f"{path}/version={n}/_SUCCESS")), default=0)


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """The table as its newest complete state holds it."""
    return read_written(spark, f"{path}/version={latest_version(spark, path)}")


def create_register(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Store ``rows``, one per key, as the first state."""
    write_table(rows, f"{path}/version=1")


def apply_batch(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                values: Sequence[str]) -> DataFrame:
    """Apply ``batch``, one row per key, and return the changed rows with their new and old values.

    A key the table lacks is inserted; one with other values is updated (NULLs are equal); one with the same is left
    alone. Returns ``action`` (``INSERT`` or ``UPDATE``), the keys, the values, and ``old_`` values. Keys are never
    NULL. Without changes no new state is written.
    """
    version = latest_version(spark, path)
    stored = read_written(spark, f"{path}/version={version}")
    old = stored.select(*keys, *[F.col(v).alias(f"old_{v}") for v in values], F.lit(True).alias("_stored"))
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"old_{v}"))
    changes = (batch.select(*keys, *values).join(old, list(keys), "left")
               .where(F.col("_stored").isNull() | ~same)
               .select(F.when(F.col("_stored"), "UPDATE").otherwise("INSERT").alias("action"), *keys, *values,
                       *[f"old_{v}" for v in values]))
    write_table(changes, f"{path}/changes/to={version + 1}")
    changes = read_written(spark, f"{path}/changes/to={version + 1}", changes.schema)
    if not changes.isEmpty():
        kept = stored.join(changes.select(*keys), list(keys), "left_anti")
        write_table(kept.select(*keys, *values).unionByName(changes.select(*keys, *values)), f"{path}/version={version + 1}")
    return changes
