"""Fingerprints, pseudonyms, encryption and seeded samples of ``staff``."""

from __future__ import annotations

import base64

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.functions.keys import canonical_row_text, hmac_sha256_hex
from relspark.operators import sampling
from relspark.session import work_path
from relspark.sources.delimited import read_delimited, write_delimited
from relspark.sources.tables import read_table

FINGERPRINT_COLUMNS = ["name", "department", "salary", "employment_status", "manager_id", "hired_on"]


def staff_row_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """MD5 fingerprint of each row's canonical text, with how many rows share it."""
    staff = read_table(spark, base, "staff")
    text = canonical_row_text([F.col(c) for c in FINGERPRINT_COLUMNS])
    fp = staff.select("emp_id", F.md5(F.encode(text, "UTF-8")).alias("fingerprint"))
    counts = fp.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("dup_count"))
    return fp.join(counts, "fingerprint").select("emp_id", "fingerprint", "dup_count")


STAFF_ROW_FINGERPRINTS_SQL = """
WITH f AS (
  SELECT emp_id, md5(concat_ws(chr(9),
    coalesce(CAST(name AS VARCHAR), '\\N'), coalesce(CAST(department AS VARCHAR), '\\N'),
    coalesce(CAST(salary AS VARCHAR), '\\N'), coalesce(CAST(employment_status AS VARCHAR), '\\N'),
    coalesce(CAST(manager_id AS VARCHAR), '\\N'), coalesce(CAST(hired_on AS VARCHAR), '\\N'))) AS fingerprint
  FROM staff)
SELECT emp_id, fingerprint, count(*) OVER (PARTITION BY fingerprint) AS dup_count FROM f
"""


def staff_pseudonymize(spark: SparkSession, base: str, key: str = "change-this-secret") -> DataFrame:
    """Replace employee ids with HMAC-SHA256 tokens that still join staff and rentals."""
    staff = read_table(spark, base, "staff")
    rentals = read_table(spark, base, "rentals")

    def token(c):
        return F.when(c.isNotNull(), hmac_sha256_hex(c.cast("string"), key))

    s = staff.select(F.lit("staff").alias("source"), F.lit(None).cast("long").alias("row_ref"),
                     token(F.col("emp_id")).alias("emp_token"), token(F.col("manager_id")).alias("manager_token"))
    r = rentals.select(F.lit("rentals").alias("source"), F.col("rental_id").alias("row_ref"),
                       token(F.col("staff_id")).alias("emp_token"),
                       F.lit(None).cast("string").alias("manager_token"))
    return s.unionByName(r)


DEFAULT_KEY = base64.b64encode(b"0123456789abcdef0123456789abcdef").decode()


def encrypt_columns(df: DataFrame, columns: list[str], key_b64: str) -> DataFrame:
    """Replace ``columns`` with base64 AES-GCM ciphertexts (random IV per value)."""
    key = F.unbase64(F.lit(key_b64))
    for c in columns:
        df = df.withColumn(c, F.base64(F.aes_encrypt(F.col(c).cast("binary"), key, F.lit("GCM"))))
    return df


def decrypt_columns(df: DataFrame, columns: list[str], key_b64: str) -> DataFrame:
    key = F.unbase64(F.lit(key_b64))
    for c in columns:
        df = df.withColumn(c, F.aes_decrypt(F.unbase64(F.col(c)), key, F.lit("GCM")).cast("string"))
    return df


def staff_encrypt_columns(spark: SparkSession, base: str, key_b64: str = DEFAULT_KEY) -> DataFrame:
    """Encrypt ``name`` and ``profile`` with AES-GCM and decrypt them again.

    Returns per employee the ciphertexts, the restored texts and whether the
    round trip gave back exactly the original values.
    """
    staff = read_table(spark, base, "staff").select("emp_id", "name", "profile", F.struct("name", "profile").alias("plain"))
    enc = encrypt_columns(staff, ["name", "profile"], key_b64) \
        .withColumnRenamed("name", "name_enc").withColumnRenamed("profile", "profile_enc")
    dec = decrypt_columns(enc.select("emp_id", "plain", F.col("name_enc").alias("name"),
                                     F.col("profile_enc").alias("profile"), "name_enc", "profile_enc"),
                          ["name", "profile"], key_b64)
    restored = dec.withColumnRenamed("name", "name_restored").withColumnRenamed("profile", "profile_restored")
    return restored.select(
        "emp_id", "name_enc", "profile_enc", "name_restored", "profile_restored",
        (F.col("plain.name").eqNullSafe(F.col("name_restored"))
         & F.col("plain.profile").eqNullSafe(F.col("profile_restored"))).alias("round_trip_ok"))


def staff_sample_rows(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct staff rows, reproducible for ``seed``."""
    staff = read_table(spark, base, "staff").select("emp_id", "name")
    return sampling.sample_exact(staff, n, seed, ["emp_id"])


def staff_sample_percent(spark: SparkSession, base: str, p: float = 10.0, seed: int = 42) -> DataFrame:
    """Each staff row kept independently with probability ``p`` percent."""
    staff = read_table(spark, base, "staff").select("emp_id", "name")
    return sampling.sample_fraction(staff, p / 100.0, seed, ["emp_id"])


def staff_random_groups(spark: SparkSession, base: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Split staff into ``k`` random groups whose sizes differ by at most one."""
    staff = read_table(spark, base, "staff").select("emp_id")
    return sampling.random_groups(staff, k, seed, ["emp_id"]).select("emp_id", "grp")


def staff_export_reload(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export staff to tab-separated text files under ``out`` and return the rows loaded from them."""
    out = out or work_path(spark, "staff_export")
    staff = read_table(spark, base, "staff")
    return read_delimited(spark, write_delimited(staff, out), staff.schema)


STAFF_EXPORT_RELOAD_SQL = "SELECT * FROM staff"
