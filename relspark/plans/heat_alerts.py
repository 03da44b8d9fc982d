"""Alerts of hot sensors, each followed by a quiet time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.operators.ordering import broadcast_if_small
from relspark.plans.readings import valid_readings
from relspark.session import cut
from relspark.sources.tables import read_table


@F.udtf(returnType="sensor_id: bigint, alert: bigint")
class AlertTimes:
    """Walks one sensor's sorted blocks of times and yields each time at which an alert is raised.

    Whether a reading raises an alert depends on the alert before it, which no window frame can tell. Within a block
    the walk leaps from one alert to the first reading after its quiet time.
    """

    def __init__(self):
        self.silent_until = None

    def eval(self, block, quiet: int):
        times = np.frombuffer(block["times"], np.int64)
        at = 0 if self.silent_until is None else int(np.searchsorted(times, self.silent_until))
        while at < len(times):
            alert = int(times[at])
            self.silent_until = alert + quiet
            yield block["sensor_id"], alert
            at = int(np.searchsorted(times, self.silent_until))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted times as one value per sensor and batch, led by the first of them."""
    for batch in batches:
        sensor, time = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        cuts = [0, *(np.flatnonzero(np.diff(sensor)) + 1), len(sensor)] if len(sensor) else []
        parts = [(sensor[a], time[a], time[a:b].astype(np.int64).tobytes()) for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in parts], t) for i, t in enumerate(
            (pa.int64(), pa.int64(), pa.binary()))], names=["sensor_id", "first", "times"])


def sensor_heat_alerts(spark: SparkSession, base: str, limit: float = 30.0, quiet_hours: float = 24.0) -> DataFrame:
    """One row per alert, with the number of hot readings held back until the next and the peak among them.

    A sensor's first reading of ``limit`` degrees or more raises an alert; so does the first one at least
    ``quiet_hours`` after the latest alert. Times are packed into blocks by many tasks; the walk, one task per sensor,
    sees blocks instead of readings. A held-back reading lies within the quiet time of its alert, so both meet in one
    of the two time bins that the quiet time touches.
    """
    if quiet_hours <= 0:
        raise ValueError("quiet_hours must be positive")
    quiet = round(quiet_hours * 3_600_000_000)
    hot = cut(valid_readings(read_table(spark, base, "readings")).where(F.col("temperature") >= limit)
              .select("reading_id", "sensor_id", "event_time", "temperature", F.unix_micros("event_time").alias("at")))
    blocks = (hot.select("sensor_id", "at").repartitionByRange("sensor_id", "at").sortWithinPartitions("sensor_id", "at")
              .mapInArrow(_blocks, "sensor_id long, first long, times binary"))
    alerts = cut(AlertTimes(blocks.asTable().partitionBy("sensor_id").orderBy("first"), F.lit(quiet)))
    time_bin = lambda t: F.floor(t / quiet)
    spans = alerts.withColumn("bin", F.explode(F.array(time_bin(F.col("alert")), time_bin(F.col("alert")) + 1)))
    held = (hot.withColumn("bin", time_bin(F.col("at"))).join(broadcast_if_small(spans), ["sensor_id", "bin"])
            .where((F.col("at") >= F.col("alert")) & (F.col("at") < F.col("alert") + quiet)))
    first = F.min(F.struct("event_time", "reading_id", "temperature"))
    return (held.groupBy("sensor_id", "alert")
            .agg(first.alias("r"), (F.count(F.lit(1)) - 1).alias("held_back"), F.max("temperature").alias("peak"))
            .select("r.reading_id", "sensor_id", "r.event_time", "r.temperature", "held_back", "peak"))
