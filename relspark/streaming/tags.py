"""Keep the tag dictionary current from the request stream.

Per micro-batch: the qualifying names of the batch are reduced to their
earliest request time, names not yet in the dictionary (the starting tags plus
every earlier batch's new names) get ids above the dictionary's maximum, and
both the new names and the first-seen times are written under the batch id.
A replayed batch sees the same earlier batches and so assigns the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relspark.plans.tags import max_id, next_ids, requested_names
from relspark.session import work_path
from relspark.sources.tables import SCHEMAS, read_table
from relspark.streaming.common import earlier_batches, read_batches, read_stream, run_available, write_batch

NEW_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("tag_id", T.LongType())])
SEEN_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("first_seen", T.TimestampType())])


def maintain_dictionary(spark: SparkSession, tags: DataFrame, source: str, out: str,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream requests from ``source`` into a dictionary that starts as ``tags``.

    Returns ``(tag_id, name, first_seen)`` after everything available was processed.
    """
    new_path, seen_path = f"{out}/new", f"{out}/seen"
    start = tags.select("tag_id", "name")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        seen = requested_names(batch).groupBy("name").agg(F.min("requested_at").alias("first_seen"))
        write_batch(seen, seen_path, batch_id)
        known = start
        earlier = earlier_batches(spark, new_path, NEW_SCHEMA, batch_id)
        if earlier is not None:
            known = known.unionByName(earlier.select("tag_id", "name"))
        fresh = seen.select("name").join(known.select("name"), "name", "left_anti")
        write_batch(next_ids(fresh, max_id(known)), new_path, batch_id)

    stream = read_stream(spark, source, SCHEMAS["tag_requests"], max_files_per_trigger)
    run_available(stream, on_batch, checkpoint or f"{out}/_checkpoint")
    dictionary = start.unionByName(read_batches(spark, new_path, NEW_SCHEMA).select("tag_id", "name"))
    first = read_batches(spark, seen_path, SEEN_SCHEMA).groupBy("name").agg(F.min("first_seen").alias("first_seen"))
    return dictionary.join(first, "name", "left").select("tag_id", "name", "first_seen")


def tag_dimension_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The tag dictionary kept current from ``tag_requests`` read as a stream."""
    out = out or work_path(spark, "tag_dimension_stream")
    return maintain_dictionary(spark, read_table(spark, base, "tags"), f"{base}/tag_requests.parquet", out)
