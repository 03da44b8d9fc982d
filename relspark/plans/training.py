"""Jobs over training reports: JSON arrays of course results, kept in a register of each employee's newest results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.functions.json_doc import array_objects
from relspark.functions.time import instant
from relspark.operators.ordering import broadcast_if_small, number_rows
from relspark.operators.register import apply_batch, create_register, latest_version, newest
from relspark.session import cut, work_path
from relspark.sources.tables import read_table

FIELDS = {"course_id": "int", "title": "string", "score": "int"}
KEYS = ["emp_id", "course_id"]
VALUES = ["title", "score"]


def course_results(reports: DataFrame) -> DataFrame:
    """One typed row per course result of ``reports``, with the report's ``doc_id``, ``emp_id`` and ``sent_at``."""
    rows = reports.select("doc_id", "emp_id", "sent_at", F.explode(array_objects(F.col("doc"), FIELDS)).alias("r"))
    return rows.select("doc_id", "r.ordinal", "emp_id", "sent_at", *[f"r.{name}" for name in FIELDS])


def staff_json_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every object of each report's array as a row; quoted whole numbers count as numbers."""
    return course_results(read_table(spark, base, "training_reports")).drop("sent_at")


def training_register_upsert(spark: SparkSession, base: str, since: str = "2024-07-01T00:00:00",
                             out: str | None = None) -> DataFrame:
    """Apply the results sent from ``since`` on to the register of earlier ones; return what changed.

    The register at ``out`` holds each employee's newest result per course. It is made from the earlier results when
    ``out`` has none yet, so a second run applies the same batch again and returns no rows.
    """
    out = out or work_path(spark, "training_register")
    reports = read_table(spark, base, "training_reports")
    start = F.col("sent_at") >= F.lit(instant(since))

    def newest_results(chosen: Column) -> DataFrame:
        results = course_results(reports.where(chosen)).where("emp_id is not null and course_id is not null")
        return newest(results, KEYS, ["sent_at", "doc_id", "ordinal"], VALUES)

    if not latest_version(spark, out):
        create_register(spark, out, newest_results(~start))
    changes = apply_batch(spark, out, newest_results(start), KEYS, VALUES)
    return changes.select("action", *KEYS, *VALUES, "old_title", "old_score")


def training_course_ids(spark: SparkSession, base: str) -> DataFrame:
    """Fill in missing course ids (NULL or 0) from results with the same title, or else with new ids.

    A title's smallest known id counts. Results whose title has none share one new id; each without a title gets its
    own. New ids follow the greatest known one. ``origin`` tells where an id comes from.
    """
    results = cut(staff_json_rows(spark, base).select(
        "doc_id", "ordinal", "title", F.when(F.col("course_id") != 0, F.col("course_id").cast("long")).alias("known")))
    missing = results.where("known is null")
    titles = results.groupBy("title").agg(F.min("known").alias("title_id")).where("title is not null")
    greatest = F.greatest(F.coalesce(results.agg(F.max("known")).scalar(), F.lit(0)), F.lit(0))
    untitled = missing.where("title is null").select("title", "doc_id", "ordinal")
    nameless = titles.where("title_id is null").select(
        "title", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("int").alias("ordinal"))
    order = [F.asc_nulls_last("title"), F.asc("doc_id"), F.asc("ordinal")]
    fresh = cut(number_rows(nameless.unionByName(untitled), order, out="place").withColumn("new_id", greatest + F.col("place")))
    ids = (titles.join(fresh.where("title is not null").select("title", "new_id"), "title", "left")
           .select("title", F.coalesce("title_id", "new_id").alias("course_id"),
                   F.when(F.col("title_id").isNull(), "new").otherwise("title").alias("origin")))
    filled = missing.where("title is not null").join(broadcast_if_small(ids), "title")
    columns = ["doc_id", "ordinal", "title", "course_id", "origin"]
    return (results.where("known is not null")
            .select("doc_id", "ordinal", "title", F.col("known").alias("course_id"), F.lit("kept").alias("origin"))
            .unionByName(filled.select(columns))
            .unionByName(fresh.where("title is null").select("doc_id", "ordinal", "title", F.col("new_id").alias("course_id"),
                                                             F.lit("new").alias("origin"))))
