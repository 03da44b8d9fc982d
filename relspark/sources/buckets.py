"""Tables stored in parts by the hash of a key, so that joins and counts by that key need no shuffle.

Tables divided into the same number of parts by equal keys are joined part by part: Spark plans one task per part and
reads both sides' files for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 4


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` at ``path`` in ``buckets`` parts by ``key`` and return it as stored.

    Rows of one part are written by up to ``SPREAD`` tasks, so a key that many rows share doesn't fill one task. The
    session's catalog names the table only while it is opened; its files stay.
    """
    spark = df.sparkSession
    part = F.pmod(F.hash(key), F.lit(buckets))
    spread = df.repartition(buckets * SPREAD, part, F.pmod(F.xxhash64(*df.columns), F.lit(SPREAD)))
    name = f"relspark_{uuid.uuid4().hex}"
    spread.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    try:
        stored = spark.table(name)
        stored.schema
    finally:
        spark.sql(f"DROP TABLE {name}")  # an external table: only its name goes
    return stored
