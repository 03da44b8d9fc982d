"""Quality rules whose limits follow each language and source, instead of one fixed cutoff for all text.

Every group gets a quantile sketch of each rate: counts over buckets whose bounds grow by a constant factor, so a
quantile is right to within ``ERROR`` of its value. Sketches of two parts of a corpus merge by adding counts, in any
order and with the same result. A rate is out of line when it lies further outside the middle half of its group than
``REACH`` times the width of that half. Junk in up to a quarter of a group doesn't move the limits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relspark.llm.text_measures import COUNTS, with_measures
from relspark.operators.ordering import broadcast_if_small
from relspark.session import cut
from relspark.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
ERROR = 0.01
REACH = 4
LEAST_GROUP = 200
SALTS = 32

# Rates per word, with the least width that the middle half of a group counts as having.
RATES = {"word_chars": 0.1, "n_symbols": 0.02, "n_dup_lines": 0.02, "n_repeat_words": 0.125}

_GROWTH = (1 + ERROR) / (1 - ERROR)
_TINY = 1e-6


def _rate(count: str) -> Column:
    return F.col(count) / F.col("n_words")


def sketches(measured: DataFrame) -> DataFrame:
    """``lang, source, rate, bucket, n``: the quantile sketches of documents with words.

    Sketches of several parts merge as their union: equal buckets add up wherever limits are taken from them.
    """
    values = F.array(*[F.struct(F.lit(name).alias("rate"), _rate(name).alias("value")) for name in RATES])
    rows = measured.where("n_words > 0").select("lang", "source", F.explode(values).alias("v"))
    bucket = F.when(F.col("v.value") < _TINY, None).otherwise(
        F.ceil(F.log(F.col("v.value")) / math.log(_GROWTH)).cast("int"))
    return (rows.groupBy("lang", "source", F.col("v.rate").alias("rate"), bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n")))


def limits(sketch: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: its ``documents``, and ``allowed``, a map from each rate to its least and highest value."""
    merged = sketch.groupBy(*keys, "rate", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "rate")
    upto = F.sum("n").over(group.orderBy(F.asc_nulls_first("bucket")))
    value = F.coalesce(2 * F.pow(F.lit(_GROWTH), F.col("bucket")) / (_GROWTH + 1), F.lit(0.0))
    ranked = merged.select(*keys, "rate", value.alias("value"), upto.alias("upto"), F.sum("n").over(group).alias("all"))
    quantile = lambda q: F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("value")))
    halves = ranked.groupBy(*keys, "rate").agg(
        F.first("all").alias("all"), quantile(0.25).alias("a"), quantile(0.75).alias("b"))
    least = F.create_map(*[F.lit(x) for pair in RATES.items() for x in pair])[F.col("rate")]
    reach = REACH * F.greatest(F.col("b") - F.col("a"), least)
    allowed = F.struct((F.col("a") - reach).alias("low"), (F.col("b") + reach).alias("high"))
    return halves.groupBy(*keys).agg(
        F.first("all").alias("documents"), F.map_from_entries(F.collect_list(F.struct("rate", allowed))).alias("allowed"))


def group_limits(sketch: DataFrame) -> DataFrame:
    """``lang, source, allowed``. A group under ``LEAST_GROUP`` documents follows its language, or else all text."""
    own = limits(sketch, ["lang", "source"])
    language = limits(sketch, ["lang"]).where(F.col("documents") >= LEAST_GROUP).select(
        F.col("lang").alias("of_lang"), F.col("allowed").alias("lang_allowed"))
    whole = limits(sketch, []).select("allowed").scalar()
    return (own.join(broadcast_if_small(language), F.col("lang").eqNullSafe(F.col("of_lang")), "left")
            .select("lang", "source", F.when(F.col("documents") >= LEAST_GROUP, F.col("allowed"))
                    .otherwise(F.coalesce(F.col("lang_allowed"), whole)).alias("allowed")))


def judge(docs: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Every document with its counts, ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id, text, lang, source``; other columns play no part. ``base_failed`` marks texts under
    ``LEAST_WORDS`` words or with more than ``MOST_REPEATED_PERCENT`` percent of their words in repeated phrases, so
    null and empty texts too. The others are kept when each rate lies within the limits of their language and source;
    a null language or source is a group of its own. ``earlier`` adds saved ``sketches`` of other documents. Repeated
    rows are judged one by one, and empty ``docs`` give no rows.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = cut(with_measures(docs, ["doc_id", "lang", "source"]).withColumn("base_failed", failed))
    sketch = sketches(measured.where("not base_failed"))
    if earlier is not None:
        sketch = sketch.unionByName(earlier)
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    allowed = cut(group_limits(cut(sketch))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "allowed", salts.alias("of_salt"))
    same = (F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
            & (F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)) == F.col("of_salt")))
    inside = F.lit(True)
    for name in RATES:
        inside = inside & _rate(name).between(F.col("allowed")[name]["low"], F.col("allowed")[name]["high"])
    return (measured.join(broadcast_if_small(allowed), same, "left")
            .select("doc_id", *COUNTS, "base_failed",
                    F.when(F.col("base_failed"), False).otherwise(inside).alias("kept")))


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """The quality verdict on every row of the ``documents`` table."""
    return judge(read_table(spark, base, "documents"))
