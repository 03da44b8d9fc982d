"""Streaming jobs: results do not depend on batching, arrival order or restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from relspark.sources.tables import read_table
from relspark.streaming.changes import (CHANGE_LOG_INGEST_SQL, CHANGE_REPLICA_SQL, ingest_change_log,
                                        maintain_replica)
from relspark.streaming.history import CHANGE_ROW_HISTORY_SQL, maintain_history
from tests.oracle import assert_same


def _landing(spark, base, parts):
    """Split the change log into ``parts`` files, newest rows first, as a landing folder would receive them."""
    folder = tempfile.mkdtemp(prefix="landing-")
    log = read_table(spark, base, "row_changes")
    for i in range(parts):
        chunk = log.where(F.pmod(F.col("seq"), F.lit(parts)) == parts - 1 - i)
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return os.path.join(folder, "*")


def test_ingest_in_batches_and_after_restart(spark, odd):
    source = _landing(spark, odd, 3)
    out = tempfile.mkdtemp(prefix="ingest-")
    first = ingest_change_log(spark, source, out, max_files_per_trigger=1)
    assert_same(first, odd, CHANGE_LOG_INGEST_SQL)
    again = ingest_change_log(spark, source, out, max_files_per_trigger=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_replica_in_batches_and_after_restart(spark, odd):
    source = _landing(spark, odd, 4)
    out = tempfile.mkdtemp(prefix="replica-")
    first = maintain_replica(spark, source, out, max_files_per_trigger=1)
    assert_same(first, odd, CHANGE_REPLICA_SQL)
    again = maintain_replica(spark, source, out, max_files_per_trigger=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_history_in_batches_and_after_restart(spark, odd):
    source = _landing(spark, odd, 4)
    out = tempfile.mkdtemp(prefix="history-")
    first = maintain_history(spark, source, out, max_files_per_trigger=1)
    assert_same(first, odd, CHANGE_ROW_HISTORY_SQL)
    again = maintain_history(spark, source, out, max_files_per_trigger=1)
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))
