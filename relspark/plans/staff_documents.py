"""JSON profile jobs over ``staff.profile``.

Documents are parsed once into a VARIANT with built-in functions; a repeated key
keeps its last value. Only the exact canonical layout needs Python, and that
runs as an Arrow-batched UDF on the executors.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.functions.json_doc import (allow_duplicate_keys, canonical_json, contains_flat,
                                         field_text, parse_object)
from relspark.sources.tables import read_table

PROFILE_FIELDS = ["first_name", "last_name", "email", "gender", "ip_address"]


def profile_fields(staff: DataFrame) -> DataFrame:
    v, valid = parse_object(F.col("profile"))
    parsed = staff.select("emp_id", v.alias("_v"), valid.alias("valid"))
    return parsed.select("emp_id", "valid",
                         *[F.when(F.col("valid"), field_text(F.col("_v"), k)).alias(k) for k in PROFILE_FIELDS])


def staff_profile_fields(spark: SparkSession, base: str) -> DataFrame:
    """Typed profile fields; NULL fields and ``valid`` false for malformed documents."""
    allow_duplicate_keys(spark)
    return profile_fields(read_table(spark, base, "staff").select("emp_id", "profile"))


def gender_frequency(spark: SparkSession, base: str) -> DataFrame:
    """How many valid profiles carry each gender text."""
    allow_duplicate_keys(spark)
    fields = profile_fields(read_table(spark, base, "staff").select("emp_id", "profile"))
    return (fields.where(F.col("valid") & F.col("gender").isNotNull())
            .groupBy("gender").agg(F.count(F.lit(1)).alias("n")))


def staff_profile_contains(spark: SparkSession, base: str, pattern: dict | str | None = None) -> DataFrame:
    """Staff whose profile object holds every key of a flat pattern with an equal value."""
    allow_duplicate_keys(spark)
    pattern = {"gender": "Female"} if pattern is None else pattern
    if isinstance(pattern, str):
        pattern = json.loads(pattern)
    staff = read_table(spark, base, "staff").select("emp_id", "profile")
    v, valid = parse_object(F.col("profile"))
    return staff.where(contains_flat(v, valid, pattern)).select("emp_id")


def staff_profile_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Every valid profile in one canonical compact text form (NULL when invalid)."""
    staff = read_table(spark, base, "staff").select("emp_id", "profile")
    return staff.select("emp_id", canonical_json(F.col("profile")).alias("profile_canonical"))


def staff_profile_entries(spark: SparkSession, base: str) -> DataFrame:
    """Every valid profile object as ``(emp_id, key, value)`` rows, the last of a repeated key winning.

    The document is parsed once into a VARIANT and its top-level fields are
    exploded in the JVM; values are JSON text for nested values and plain
    text for strings.
    """
    allow_duplicate_keys(spark)
    staff = read_table(spark, base, "staff").select("emp_id", "profile")
    v, valid = parse_object(F.col("profile"))
    objects = staff.select("emp_id", F.when(valid, v).alias("_v")).where(F.col("_v").isNotNull())
    as_map = F.try_variant_get(F.col("_v"), "$", "map<string, variant>")
    entries = objects.select("emp_id", F.explode(as_map).alias("key", "_val"))
    text = F.coalesce(F.try_variant_get(F.col("_val"), "$", "string"), F.to_json(F.col("_val")))
    return entries.select("emp_id", "key", F.when(F.schema_of_variant("_val") != "VOID", text).alias("value"))
