"""Batch jobs over the row-change log ``row_changes``.

A change log row is ``(seq, table_name, op, a, b, c, changed_at, changed_by)``
with key ``(table_name, a, b)``. Only ops ``I``, ``U`` and ``D`` are valid, and a
replayed ``seq`` is an identical copy. The state of a key is the row with the
highest ``seq``; a ``D`` there means the key is absent. Picking that row is a
``max`` over a struct led by ``seq``, a partial aggregate, so a key with a long
history never needs its rows in one place.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.operators.ordering import top_k_per_group
from relspark.sources.tables import read_table

KEY = ["table_name", "a", "b"]
VALID_OPS = ["I", "U", "D"]


def _instant(text: str) -> datetime:
    t = datetime.fromisoformat(text)
    return t if t.tzinfo else t.replace(tzinfo=timezone.utc)


def valid_changes(log: DataFrame) -> DataFrame:
    """Rows with a valid op, one per ``seq``."""
    return log.where(F.col("op").isin(*VALID_OPS)).dropDuplicates(["seq"])


def latest_state(changes: DataFrame, keep_deletes: bool = False) -> DataFrame:
    """Per key, the row with the highest ``seq``: ``(table_name, a, b, c, last_seq[, op])``.

    Deleted keys are dropped unless ``keep_deletes`` (then ``op`` is kept so a
    later merge can tell a delete marker from a row).
    """
    last = changes.groupBy(*KEY).agg(F.max(F.struct("seq", "op", "c")).alias("_m"))
    out = last.select(*KEY, F.col("_m.c").alias("c"), F.col("_m.seq").alias("last_seq"), F.col("_m.op").alias("op"))
    if keep_deletes:
        return out
    return out.where(F.col("op") != "D").drop("op")


def snapshot_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """The logged tables at an instant. Replays need no removal: a copy of the newest change changes nothing."""
    return latest_state(log.where(F.col("op").isin(*VALID_OPS) & (F.col("changed_at") <= F.lit(as_of))))


def change_snapshot_as_of(spark: SparkSession, base: str, as_of: str = "2024-01-01T00:00:00") -> DataFrame:
    """Each logged table as it stood at ``as_of``."""
    return snapshot_as_of(read_table(spark, base, "row_changes"), _instant(as_of))


_LATEST_SQL = """v AS (SELECT DISTINCT seq, table_name, op, a, b, c, changed_at FROM row_changes WHERE op IN ('I', 'U', 'D'))"""

CHANGE_SNAPSHOT_AS_OF_SQL = f"""
WITH {_LATEST_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, a, b ORDER BY seq DESC) AS rn
      FROM v WHERE changed_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00')
SELECT table_name, a, b, c, seq AS last_seq FROM r WHERE rn = 1 AND op <> 'D'
"""


def change_notifications(spark: SparkSession, base: str) -> DataFrame:
    """One notification text per valid change: ``"table",op,"a"='..',"b"='..'``."""
    v = valid_changes(read_table(spark, base, "row_changes"))
    payload = F.format_string('"%s",%s,"a"=\'%d\',"b"=\'%s\'', F.col("table_name"), F.col("op"), F.col("a"),
                              F.date_format("b", "yyyy-MM-dd"))
    return v.select("seq", payload.alias("payload"))


CHANGE_NOTIFICATIONS_SQL = """
SELECT DISTINCT seq, '"' || table_name || '",' || op || ',"a"=''' || CAST(a AS VARCHAR) || ''',"b"=''' ||
  strftime(b, '%Y-%m-%d') || '''' AS payload
FROM row_changes WHERE op IN ('I', 'U', 'D')
"""


def change_value_crosstab(spark: SparkSession, base: str, slots: int = 3) -> DataFrame:
    """The first ``slots`` values each key received, spread over ``v1..vN`` by log position."""
    v = valid_changes(read_table(spark, base, "row_changes")).where(F.col("op") != "D")
    first = top_k_per_group(v.select(*KEY, "seq", "c"), KEY, [F.col("seq").asc()], slots,
                            salt_cols=["seq"], out="_pos")
    return first.groupBy(*KEY).agg(*[F.max(F.when(F.col("_pos") == i, F.col("c"))).alias(f"v{i}")
                                     for i in range(1, slots + 1)])


CHANGE_VALUE_CROSSTAB_SQL = f"""
WITH {_LATEST_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, a, b ORDER BY seq) AS pos FROM v WHERE op <> 'D')
SELECT table_name, a, b, max(c) FILTER (WHERE pos = 1) AS v1, max(c) FILTER (WHERE pos = 2) AS v2,
       max(c) FILTER (WHERE pos = 3) AS v3
FROM r GROUP BY table_name, a, b
"""


def change_snapshot_diff(spark: SparkSession, base: str, t1: str = "2024-01-01T00:00:00",
                         t2: str = "2024-07-01T00:00:00") -> DataFrame:
    """Keys added, removed or changed between the snapshots at ``t1`` and ``t2``."""
    log = read_table(spark, base, "row_changes")
    old = snapshot_as_of(log, _instant(t1)).select(*KEY, F.col("c").alias("old_c"), F.lit(True).alias("_o"))
    new = snapshot_as_of(log, _instant(t2)).select(*KEY, F.col("c").alias("new_c"), F.lit(True).alias("_n"))
    both = old.join(new, KEY, "full")
    kind = (F.when(F.col("_o").isNull(), "added").when(F.col("_n").isNull(), "removed")
            .when(~F.col("old_c").eqNullSafe(F.col("new_c")), "changed"))
    return (both.select(*KEY, kind.alias("kind"), "old_c", "new_c").where(F.col("kind").isNotNull()))


CHANGE_SNAPSHOT_DIFF_SQL = f"""
WITH {_LATEST_SQL},
s1 AS (SELECT table_name, a, b, c FROM (SELECT *, row_number() OVER (PARTITION BY table_name, a, b ORDER BY seq DESC) rn
       FROM v WHERE changed_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00') WHERE rn = 1 AND op <> 'D'),
s2 AS (SELECT table_name, a, b, c FROM (SELECT *, row_number() OVER (PARTITION BY table_name, a, b ORDER BY seq DESC) rn
       FROM v WHERE changed_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1 AND op <> 'D')
SELECT coalesce(s1.table_name, s2.table_name) AS table_name, coalesce(s1.a, s2.a) AS a, coalesce(s1.b, s2.b) AS b,
  CASE WHEN s1.a IS NULL THEN 'added' WHEN s2.a IS NULL THEN 'removed' ELSE 'changed' END AS kind,
  s1.c AS old_c, s2.c AS new_c
FROM s1 FULL JOIN s2 ON s1.table_name = s2.table_name AND s1.a = s2.a AND s1.b = s2.b
WHERE s1.a IS NULL OR s2.a IS NULL OR s1.c IS DISTINCT FROM s2.c
"""
