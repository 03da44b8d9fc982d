"""Jobs over the sensor series ``readings``, the largest table.

One sensor sends about a tenth of all rows, so nothing here puts a whole sensor
in one task:

- row-order windows (previous reading, neighbours) use
  :func:`relspark.operators.ordering.neighbor_values`, which range-sorts the
  series and patches only the few rows at partition edges;
- the trailing-hour window runs per sensor and day, each day also holding a
  copy of the previous day's last hour, so every task is one sensor-day;
- top readings per sensor use a salted two-level top-k;
- counts, means and quantiles are partial aggregates.

Monthly partitions are computed on the New York wall clock: a month's bounds are
local midnights, daylight saving included.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relspark.operators.ordering import broadcast_if_small, neighbor_values, top_k_per_group
from relspark.session import work_path
from relspark.sources.fs import list_dirs, move_own, stored_bytes
from relspark.sources.tables import read_table, read_written, table_path, write_table
from relspark.functions.time import local_month, utc_date

SENTINEL = -999.99
ZONE = "America/New_York"
READING_COLUMNS = ["reading_id", "sensor_id", "event_time", "received_at", "temperature", "band"]


def is_bad(temperature) -> "F.Column":
    """A reading is bad when its temperature is missing or the -999.99 sentinel."""
    return temperature.isNull() | (temperature == F.lit(SENTINEL).cast("decimal(5,2)"))


def valid_readings(readings: DataFrame) -> DataFrame:
    """Good readings, one row per ``reading_id`` (redeliveries are identical copies)."""
    return readings.where(~is_bad(F.col("temperature"))).dropDuplicates(["reading_id"])


_VALID_SQL = """valid AS (
  SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND temperature <> -999.99)"""


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "readings")


# --- row-order windows -------------------------------------------------------

def readings_lag_delta(spark: SparkSession, base: str) -> DataFrame:
    """Change in temperature and seconds elapsed since the sensor's previous reading."""
    v = valid_readings(_readings(spark, base)).select("reading_id", "sensor_id", "event_time", "temperature")
    order = [F.col("event_time").asc(), F.col("reading_id").asc()]
    nb = neighbor_values(v, ["sensor_id"], order, ["reading_id", "temperature", "event_time"], before=1)
    gap = F.unix_micros(F.col("event_time")) - F.unix_micros(F.col("event_time_lag1"))
    return nb.select(
        "reading_id", "sensor_id", F.col("reading_id_lag1").alias("prev_reading_id"),
        (F.col("temperature") - F.col("temperature_lag1")).cast("decimal(6,2)").alias("delta"),
        F.when(gap.isNotNull(), (gap / F.lit(1_000_000)).cast("long")).alias("gap_seconds"))


READINGS_LAG_DELTA_SQL = f"""
WITH {_VALID_SQL}
SELECT reading_id, sensor_id, lag(reading_id) OVER w AS prev_reading_id,
  CAST(temperature - lag(temperature) OVER w AS DECIMAL(6,2)) AS delta,
  CAST(trunc((epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM valid WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time, reading_id)
"""


def readings_neighbor_avg(spark: SparkSession, base: str, span: int = 2) -> DataFrame:
    """Mean of the ``span`` readings before and after each reading, the reading itself excluded."""
    v = valid_readings(_readings(spark, base)).select("reading_id", "sensor_id", "event_time", "temperature")
    order = [F.col("event_time").asc(), F.col("reading_id").asc()]
    nb = neighbor_values(v, ["sensor_id"], order, ["reading_id", "temperature"], before=span, after=span)
    others = [f"lag{j}" for j in range(1, span + 1)] + [f"lead{j}" for j in range(1, span + 1)]
    present = [F.col(f"reading_id_{o}").isNotNull().cast("long") for o in others]
    temps = [F.coalesce(F.col(f"temperature_{o}").cast("double"), F.lit(0.0)) for o in others]
    n = sum(present[1:], present[0])
    total = sum(temps[1:], temps[0])
    avg = F.when(n > 0, total / n)
    return nb.select("reading_id", n.alias("neighbors"), avg.alias("neighbor_avg"),
                     (F.col("temperature").cast("double") - avg).alias("deviation"))


READINGS_NEIGHBOR_AVG_SQL = f"""
WITH {_VALID_SQL}
SELECT reading_id, count(*) OVER w AS neighbors, avg(CAST(temperature AS DOUBLE)) OVER w AS neighbor_avg,
  CAST(temperature AS DOUBLE) - avg(CAST(temperature AS DOUBLE)) OVER w AS deviation
FROM valid WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time, reading_id
  ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING EXCLUDE CURRENT ROW)
"""


def readings_week_frames(spark: SparkSession, base: str, span: int = 2) -> DataFrame:
    """The temperatures from ``span`` readings before to ``span`` after each reading of a sensor, in order.

    ``around`` holds all of them, ``without_ties`` leaves out other readings of the same week (Monday to Sunday, UTC),
    and ``other_weeks`` the reading itself too; it is NULL when nothing remains.
    """
    week = F.floor((F.unix_date(utc_date(F.col("event_time"))) + 3) / 7).alias("week")
    v = valid_readings(_readings(spark, base)).select("reading_id", "sensor_id", "event_time", "temperature", week)
    order = [F.col("event_time").asc(), F.col("reading_id").asc()]
    nb = neighbor_values(v, ["sensor_id"], order, ["temperature", "week"], before=span, after=span)
    places = [*[f"_lag{j}" for j in range(span, 0, -1)], "", *[f"_lead{j}" for j in range(1, span + 1)]]

    def frame(keep) -> "F.Column":
        return F.array_compact(F.array(*[F.when(keep(p), F.col(f"temperature{p}")) for p in places]))

    elsewhere = lambda p: F.col(f"week{p}") != F.col("week")
    others = frame(elsewhere)
    return nb.select("reading_id", frame(lambda p: F.lit(True)).alias("around"),
                     frame(lambda p: elsewhere(p) if p else F.lit(True)).alias("without_ties"),
                     F.when(F.size(others) > 0, others).alias("other_weeks"))


READINGS_WEEK_FRAMES_SQL = f"""
WITH {_VALID_SQL},
f AS (SELECT reading_id, date_trunc('week', timezone('UTC', event_time)) AS week,
        list({{'id': reading_id, 't': temperature, 'w': date_trunc('week', timezone('UTC', event_time))}}) OVER (
          PARTITION BY sensor_id ORDER BY event_time, reading_id ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS frame
      FROM valid)
SELECT reading_id, [x.t for x in frame] AS around, [x.t for x in frame if x.w <> week OR x.id = reading_id] AS without_ties,
  CASE WHEN len([x for x in frame if x.w <> week]) > 0 THEN [x.t for x in frame if x.w <> week] END AS other_weeks
FROM f
"""


def reading_band_position(spark: SparkSession, base: str) -> DataFrame:
    """Where each closed band lies against the same sensor's previous band."""
    rows = (_readings(spark, base).where(F.col("band").isNotNull()).dropDuplicates(["reading_id"])
            .select("reading_id", "sensor_id", "event_time", "band"))
    order = [F.col("event_time").asc(), F.col("reading_id").asc()]
    nb = neighbor_values(rows, ["sensor_id"], order, ["reading_id", "band"], before=1)
    b, p = F.col("band"), F.col("band_lag1")
    return (nb.where(F.col("reading_id_lag1").isNotNull())
            .select("reading_id", F.col("reading_id_lag1").alias("prev_reading_id"),
                    F.when(b["hi"] < p["lo"], "left").when(b["lo"] > p["hi"], "right")
                    .otherwise("overlap").alias("position"),
                    ((p["lo"] <= b["lo"]) & (b["hi"] <= p["hi"])).alias("contained")))


READING_BAND_POSITION_SQL = """
WITH v AS (SELECT DISTINCT * FROM readings WHERE band IS NOT NULL),
w AS (SELECT reading_id, band, lag(reading_id) OVER o AS prev_reading_id, lag(band) OVER o AS p
      FROM v WINDOW o AS (PARTITION BY sensor_id ORDER BY event_time, reading_id))
SELECT reading_id, prev_reading_id,
  CASE WHEN band.hi < p.lo THEN 'left' WHEN band.lo > p.hi THEN 'right' ELSE 'overlap' END AS position,
  p.lo <= band.lo AND band.hi <= p.hi AS contained
FROM w WHERE prev_reading_id IS NOT NULL
"""


TASK_READINGS = 500_000


def readings_trailing_hour_avg(spark: SparkSession, base: str, hours: int = 1,
                               bucket_hours: int = 24) -> DataFrame:
    """Mean temperature of the sensor over ``[t - hours, t]`` for every reading at ``t``.

    Readings are dealt out by sensor and ``bucket_hours`` slice; those of the last ``hours`` of a slice also go to
    the next one. The number of tasks follows the number of readings, so that of a task's readings does not.
    """
    if bucket_hours < hours:
        raise ValueError("bucket_hours must cover the window length")
    length = hours * 3_600_000_000
    width = bucket_hours * 3_600_000_000
    readings = _readings(spark, base).select("reading_id", "sensor_id", "event_time", "temperature")
    tasks = max(spark.sparkContext.defaultParallelism, -(-readings.count() // TASK_READINGS))
    t = F.unix_micros("event_time")
    home = F.floor(t / F.lit(width)).cast("long")
    slices = F.when(t >= (home + 1) * F.lit(width) - F.lit(length), F.array(home, home + 1)).otherwise(F.array(home))
    both = (valid_readings(readings.repartition(tasks, "reading_id"))
            .select("*", t.alias("_t"), F.posexplode(slices).alias("_later", "_b"))
            .repartition(tasks, "sensor_id", "_b"))
    w = Window.partitionBy("sensor_id", "_b").orderBy("_t").rangeBetween(-length, 0)
    return (both.select("reading_id", "sensor_id", "event_time", "_later",
                        F.count(F.lit(1)).over(w).alias("n"),
                        F.avg(F.col("temperature").cast("double")).over(w).alias("avg_temp"))
            .where("_later = 0").drop("_later"))


READINGS_TRAILING_HOUR_AVG_SQL = f"""
WITH {_VALID_SQL}
SELECT reading_id, sensor_id, event_time, count(*) OVER w AS n, avg(CAST(temperature AS DOUBLE)) OVER w AS avg_temp
FROM valid WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time
  RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
"""


def sensor_hottest_readings(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` highest valid temperatures of each sensor; ties go to the earlier reading."""
    v = valid_readings(_readings(spark, base)).select("reading_id", "sensor_id", "temperature", "event_time")
    order = [F.col("temperature").desc(), F.col("event_time").asc(), F.col("reading_id").asc()]
    top = top_k_per_group(v, ["sensor_id"], order, k, salt_cols=["reading_id"])
    return top.select("sensor_id", "pos", "reading_id", "temperature", "event_time")


SENSOR_HOTTEST_READINGS_SQL = f"""
WITH {_VALID_SQL}, r AS (
  SELECT sensor_id, CAST(row_number() OVER (PARTITION BY sensor_id
           ORDER BY temperature DESC, event_time, reading_id) AS INTEGER) AS pos,
         reading_id, temperature, event_time FROM valid)
SELECT * FROM r WHERE pos <= 3
"""


# --- daily aggregates -----------------------------------------------------------

def readings_daily_gapfill(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and UTC day, count and mean on a spine from the first to the last day."""
    v = valid_readings(_readings(spark, base)).select(
        "sensor_id", utc_date(F.col("event_time")).alias("day"), F.col("temperature").cast("double").alias("t"))
    daily = v.groupBy("sensor_id", "day").agg(F.count(F.lit(1)).alias("n"), F.avg("t").alias("avg_temp"))
    spans = daily.groupBy("sensor_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    spine = spans.select("sensor_id", F.explode(F.sequence("d0", "d1")).alias("day"))
    return (spine.join(daily, ["sensor_id", "day"], "left")
            .select("sensor_id", "day", F.coalesce("n", F.lit(0)).alias("n"), "avg_temp"))


READINGS_DAILY_GAPFILL_SQL = f"""
WITH {_VALID_SQL},
d AS (SELECT sensor_id, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS n,
             avg(CAST(temperature AS DOUBLE)) AS avg_temp FROM valid GROUP BY 1, 2),
s AS (SELECT sensor_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
      FROM d GROUP BY sensor_id)
SELECT s.sensor_id, s.day, coalesce(d.n, 0) AS n, d.avg_temp FROM s LEFT JOIN d USING (sensor_id, day)
"""


def readings_daily_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile per sensor and UTC day (exact count)."""
    v = valid_readings(_readings(spark, base)).select(
        "sensor_id", utc_date(F.col("event_time")).alias("day"), F.col("temperature").cast("double").alias("t"))
    q = v.groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("t", [0.5, 0.95], accuracy).alias("_q"))
    return q.select("sensor_id", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def reading_duplicate_audit(spark: SparkSession, base: str) -> DataFrame:
    """Reading ids delivered more than once, and whether the copies disagree."""
    r = _readings(spark, base)
    per_variant = r.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_id = per_variant.groupBy("reading_id").agg(F.sum("_c").alias("copies"),
                                                   F.count(F.lit(1)).alias("variants"))
    return (per_id.where(F.col("copies") > 1)
            .select("reading_id", "copies", "variants", (F.col("variants") > 1).alias("conflicting")))


READING_DUPLICATE_AUDIT_SQL = """
WITH v AS (SELECT reading_id, count(*) AS c FROM readings GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT reading_id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS variants, count(*) > 1 AS conflicting
FROM v GROUP BY reading_id HAVING sum(c) > 1
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(READING_COLUMNS))


def reading_band_classes(spark: SparkSession, base: str, classes: DataFrame | None = None) -> DataFrame:
    """Join each band to the temperature classes whose closed range contains it.

    ``classes(name, lo, hi)`` is a small parameter table; each band is matched
    by an equi-join on whole-degree cells of the class bounds, then rechecked.
    """
    if classes is None:
        classes = spark.createDataFrame(DEFAULT_CLASSES, "name string, lo double, hi double")
    r = (_readings(spark, base).where(F.col("band").isNotNull())
         .select("reading_id", F.col("band.lo").alias("blo"), F.col("band.hi").alias("bhi"))
         .dropDuplicates(["reading_id"]))
    # a class [lo, hi] containing the band contains band.lo; key both sides by the cell of a value
    cells = classes.select(F.col("name").alias("class_name"), "lo", "hi",
                           F.explode(F.sequence(F.floor("lo").cast("long"),
                                                F.floor("hi").cast("long"))).alias("_cell"))
    keyed = r.withColumn("_cell", F.floor("blo").cast("long"))
    return (keyed.join(broadcast_if_small(cells), "_cell")
            .where((F.col("lo") <= F.col("blo")) & (F.col("bhi") <= F.col("hi")))
            .select("reading_id", "class_name"))


# Temperature classes in degrees Celsius: name, lower and upper bound, both closed.
DEFAULT_CLASSES = [("freezing", -50.0, 0.0), ("cold", 0.0, 10.0), ("mild", 10.0, 20.0),
                   ("warm", 20.0, 30.0), ("hot", 30.0, 60.0)]

READING_BAND_CLASSES_SQL = """
WITH c(class_name, lo, hi) AS (VALUES ('freezing', -50.0, 0.0), ('cold', 0.0, 10.0), ('mild', 10.0, 20.0),
                                      ('warm', 20.0, 30.0), ('hot', 30.0, 60.0)),
r AS (SELECT DISTINCT reading_id, band.lo AS blo, band.hi AS bhi FROM readings WHERE band IS NOT NULL)
SELECT reading_id, class_name FROM r JOIN c ON c.lo <= r.blo AND r.bhi <= c.hi
"""


# --- monthly partitions ------------------------------------------------------------

def month_label(month) -> "F.Column":
    return F.date_format(month, "'y'yyyy'm'MM")


def readings_month_partitions(spark: SparkSession, base: str, first: str = "2023-01",
                              last: str = "2024-12", zone: str = ZONE,
                              out: str | None = None) -> DataFrame:
    """Route readings to monthly range partitions (New York local months) or ``default``.

    The table is written partitioned by ``partition``; the job returns what it
    reads back.
    """
    out = out or work_path(spark, "readings_month_partitions")
    lo = date.fromisoformat(first + "-01")
    hi = date.fromisoformat(last + "-01")
    month = local_month(F.col("event_time"), zone)
    inside = month.between(F.lit(lo), F.lit(hi))
    labelled = _readings(spark, base).withColumn(
        "partition", F.when(inside, month_label(month)).otherwise(F.lit("default")))
    write_table(labelled, out, partition_by=["partition"])
    return read_written(spark, out, labelled.schema).select(
        "reading_id", "sensor_id", "event_time", "temperature", "partition")


READINGS_MONTH_PARTITIONS_SQL = """
SELECT reading_id, sensor_id, event_time, temperature,
  CASE WHEN m BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' THEN strftime(m, 'y%Ym%m') ELSE 'default' END AS partition
FROM (SELECT *, CAST(date_trunc('month', timezone('America/New_York', event_time)) AS DATE) AS m FROM readings)
"""


def readings_partition_inventory(spark: SparkSession, base: str, zone: str = ZONE) -> DataFrame:
    """Rows, distinct sensors and event-time range of each New York month."""
    r = _readings(spark, base)
    return (r.groupBy(local_month(F.col("event_time"), zone).alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("sensor_id").alias("sensors"),
                 F.min("event_time").alias("min_time"), F.max("event_time").alias("max_time")))


READINGS_PARTITION_INVENTORY_SQL = """
SELECT CAST(date_trunc('month', timezone('America/New_York', event_time)) AS DATE) AS month,
  count(*) AS rows, count(DISTINCT sensor_id) AS sensors, min(event_time) AS min_time, max(event_time) AS max_time
FROM readings GROUP BY 1
"""


def readings_retention(spark: SparkSession, base: str, keep_from: str = "2024-01",
                       zone: str = ZONE, out: str | None = None) -> DataFrame:
    """Archive and drop monthly partitions older than ``keep_from``; report kept and archived rows.

    The table is written partitioned by month. Expired month folders are then moved from ``live`` to ``archive``, so
    no row is written twice.
    """
    out = out or work_path(spark, "readings_retention")
    cutoff = date.fromisoformat(keep_from + "-01")
    live, archive = f"{out}/live", f"{out}/archive"
    labelled = _readings(spark, base).withColumn("month", local_month(F.col("event_time"), zone))
    write_table(labelled, live, partition_by=["month"])
    write_table(labelled.limit(0), archive)
    for name in list_dirs(spark, live):
        if name.startswith("month=") and name[len("month="):] < cutoff.isoformat():
            move_own(spark, f"{live}/{name}", f"{archive}/{name}")
    kept = read_written(spark, live, labelled.schema).groupBy("month").agg(F.count(F.lit(1)).alias("kept"))
    gone = read_written(spark, archive, labelled.schema).groupBy("month").agg(
        F.count(F.lit(1)).alias("archived"))
    return (kept.join(gone, "month", "full")
            .select("month", F.coalesce("kept", F.lit(0)).alias("kept"),
                    F.coalesce("archived", F.lit(0)).alias("archived")))


READINGS_RETENTION_SQL = """
SELECT m AS month, count(*) FILTER (WHERE m >= DATE '2024-01-01') AS kept,
       count(*) FILTER (WHERE m < DATE '2024-01-01') AS archived
FROM (SELECT CAST(date_trunc('month', timezone('America/New_York', event_time)) AS DATE) AS m FROM readings)
GROUP BY m
"""


def readings_ingest(spark: SparkSession, base: str, zone: str = ZONE, out: str | None = None) -> DataFrame:
    """Quarantine bad readings, drop redeliveries, write the clean series by event month.

    A rerun with the same ``out`` replaces both outputs.
    """
    out = out or work_path(spark, "readings_ingest")
    r = _readings(spark, base)
    write_table(r.where(is_bad(F.col("temperature"))), f"{out}/quarantine")
    clean = valid_readings(r).withColumn("month", local_month(F.col("event_time"), zone))
    write_table(clean, f"{out}/clean", partition_by=["month"])
    return read_written(spark, f"{out}/clean", clean.schema).select(*READING_COLUMNS, "month")


READINGS_INGEST_SQL = f"""
WITH {_VALID_SQL}
SELECT *, CAST(date_trunc('month', timezone('America/New_York', event_time)) AS DATE) AS month FROM valid
"""


def readings_compact(spark: SparkSession, base: str, file_bytes: int = 128 << 20,
                     out: str | None = None) -> DataFrame:
    """Rewrite readings into range-partitioned files of about ``file_bytes``, sorted by sensor and time.

    Writes to a new folder, never over the input, and returns what it reads back.
    """
    out = out or work_path(spark, "readings_compact")
    keys = ["sensor_id", "event_time", "reading_id"]
    r = _readings(spark, base)
    files = max(1, -(-stored_bytes(spark, table_path(base, "readings")) // file_bytes))
    write_table(r.repartitionByRange(files, *keys).sortWithinPartitions(*keys), out)
    return read_written(spark, out, r.schema)


READINGS_COMPACT_SQL = "SELECT * FROM readings"


# --- further reports -----------------------------------------------------------------

def reading_temperature_histogram(spark: SparkSession, base: str, width: float = 1.0) -> DataFrame:
    """Valid readings counted by temperature rounded to the nearest multiple of ``width`` degrees."""
    v = valid_readings(_readings(spark, base))
    bucket = (F.rint(F.col("temperature").cast("double") / F.lit(width)) * F.lit(width)).alias("bucket")
    return v.groupBy(bucket).agg(F.count(F.lit(1)).alias("n"))


READING_TEMPERATURE_HISTOGRAM_SQL = f"""
WITH {_VALID_SQL}
SELECT CAST(round_even(CAST(temperature AS DOUBLE), 0) AS DOUBLE) AS bucket, count(*) AS n FROM valid GROUP BY 1
"""


def sensor_first_last(spark: SparkSession, base: str, nth: int = 3) -> DataFrame:
    """Per sensor: the first, ``nth`` and last valid reading in event order (ties by reading id).

    The ends are ``min``/``max`` of a struct led by the order keys (partial
    aggregates); the ``nth`` comes from the salted top-k, so no sensor's rows
    meet in one task.
    """
    v = valid_readings(_readings(spark, base)).select("sensor_id", "event_time", "reading_id", "temperature")
    key = F.struct("event_time", "reading_id", "temperature")
    ends = v.groupBy("sensor_id").agg(F.min(key).alias("_f"), F.max(key).alias("_l"), F.count(F.lit(1)).alias("n"))
    order = [F.col("event_time").asc(), F.col("reading_id").asc()]
    nth_row = (top_k_per_group(v, ["sensor_id"], order, nth, salt_cols=["reading_id"])
               .where(F.col("pos") == nth).select("sensor_id", F.col("reading_id").alias("nth_reading_id")))
    return (ends.join(nth_row, "sensor_id", "left")
            .select("sensor_id", "n", F.col("_f.reading_id").alias("first_reading_id"),
                    F.col("_f.temperature").alias("first_temperature"), "nth_reading_id",
                    F.col("_l.reading_id").alias("last_reading_id"), F.col("_l.temperature").alias("last_temperature")))


SENSOR_FIRST_LAST_SQL = f"""
WITH {_VALID_SQL},
w AS (SELECT sensor_id,
        count(*) OVER s AS n,
        first_value(reading_id) OVER s AS first_reading_id, first_value(temperature) OVER s AS first_temperature,
        nth_value(reading_id, 3) OVER s AS nth_reading_id,
        last_value(reading_id) OVER s AS last_reading_id, last_value(temperature) OVER s AS last_temperature
      FROM valid WINDOW s AS (PARTITION BY sensor_id ORDER BY event_time, reading_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT DISTINCT * FROM w
"""


def reading_surplus_copies(spark: SparkSession, base: str) -> DataFrame:
    """The redelivered copies beyond the first of every distinct reading row (multiset difference)."""
    r = _readings(spark, base)
    return r.exceptAll(r.distinct())


READING_SURPLUS_COPIES_SQL = "SELECT * FROM readings EXCEPT ALL SELECT DISTINCT * FROM readings"
