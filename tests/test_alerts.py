"""Heat alerts against a plain walk over each sensor's readings."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from relspark.plans import heat_alerts


def plain_alerts(rows, limit, quiet):
    hot = {r.reading_id: r for r in rows if r.temperature not in (None, Decimal("-999.99")) and r.temperature >= limit}
    latest, out = {}, {}
    for r in sorted(hot.values(), key=lambda r: (r.event_time, r.reading_id)):
        alert = latest.get(r.sensor_id)
        if alert is None or r.event_time - alert.event_time >= quiet:
            latest[r.sensor_id] = r
            out[r.reading_id] = [r.sensor_id, r.event_time, r.temperature, 0, r.temperature]
        else:
            out[alert.reading_id][3] += 1
            out[alert.reading_id][4] = max(out[alert.reading_id][4], r.temperature)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("limit,quiet", [(30.0, 24.0), (12.5, 0.5), (5.0, 1000.0)])
def test_alerts_match_a_plain_walk(spark, data_root, folder, limit, quiet):
    base = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{base}/readings.parquet").collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # a sensor fills many blocks
    try:
        got = heat_alerts.sensor_heat_alerts(spark, base, limit, quiet).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = plain_alerts(rows, limit, dt.timedelta(hours=quiet))
    assert len(got) == len(want) > 0
    assert {r.reading_id: list(r)[1:] for r in got} == want
