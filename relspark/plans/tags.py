"""Jobs over the tag dictionary ``tags`` and the request stream ``tag_requests``.

Set-based get-or-create, merge, strict lookup and orphan sweeps: each is a few
joins over distinct names, never a loop over rows. New keys are numbered above
the dictionary's current maximum with the range-partitioned numbering, so key
assignment is distributed and reproducible. Writes go to new folders; the
written dictionary is what a rerun reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.functions.keys import NAMESPACE_DNS, uuid_v5
from relspark.functions.text import is_blank, lookup_form, trigram_set
from relspark.operators.ordering import number_rows
from relspark.operators.similarity import similar_pairs
from relspark.session import work_path
from relspark.sources.tables import read_table, read_written, write_table

MAX_NAME_LENGTH = 50


def _tags(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tags")


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tag_requests")


def tag_uuid_keys(spark: SparkSession, base: str, namespace: str = NAMESPACE_DNS) -> DataFrame:
    """A version 5 UUID per tag, from the UTF-8 bytes of its name."""
    return _tags(spark, base).select("tag_id", "name", uuid_v5(F.col("name"), namespace).alias("uuid"))


def tag_sorted_listing(spark: SparkSession, base: str) -> DataFrame:
    """Number tags in Unicode collation order (letters, then accents, then case, lower first)."""
    order = [F.collate(F.col("name"), "UNICODE").asc(), F.col("tag_id").asc()]
    return number_rows(_tags(spark, base), order, out="position").select("tag_id", "name", "position")


def with_lookup(df: DataFrame, name: str = "name", out: str = "lookup") -> DataFrame:
    """Add the lookup form of ``name``, computed once per distinct name and joined back."""
    distinct = df.select(name).where(F.col(name).isNotNull()).distinct()
    forms = distinct.select(F.col(name).alias("_nm"), lookup_form(F.col(name)).alias(out))
    return df.join(forms, df[name] == forms["_nm"], "left").drop("_nm")


def tag_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Tags whose names coincide once padding, case and Unicode width are ignored."""
    t = with_lookup(_tags(spark, base), out="group_key")
    sizes = t.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size"))
    return t.join(sizes, "group_key").where(F.col("group_size") > 1).select("tag_id", "name", "group_key", "group_size")


def tag_lookup_strict(spark: SparkSession, base: str) -> DataFrame:
    """Requested names matching no tag or several tags, ignoring case, padding and width."""
    req = _requests(spark, base).where(F.col("name").isNotNull())
    per_name = with_lookup(req.groupBy("name").agg(F.count(F.lit(1)).alias("requests")))
    per_name = per_name.where(F.col("lookup") != "")
    forms = with_lookup(_tags(spark, base)).groupBy("lookup").agg(F.count(F.lit(1)).alias("matches"))
    joined = per_name.join(forms, "lookup", "left").withColumn("matches", F.coalesce("matches", F.lit(0)))
    status = F.when(F.col("matches") == 0, "NOT_FOUND").when(F.col("matches") > 1, "TOO_MANY")
    return (joined.select("name", status.alias("status"), F.col("matches").cast("long").alias("matches"), "requests")
            .where(F.col("status").isNotNull()))


def tag_orphan_sweep(spark: SparkSession, base: str, dry_run: bool = True, out: str | None = None) -> DataFrame:
    """Tags no request names exactly; unless ``dry_run``, also write the dictionary without them."""
    tags = _tags(spark, base)
    named = _requests(spark, base).select(F.col("name").alias("_n")).where(F.col("_n").isNotNull()).distinct()
    orphans = tags.join(named, tags["name"] == named["_n"], "left_anti")
    if not dry_run:
        out = out or work_path(spark, "tag_orphan_sweep")
        write_table(tags.join(orphans.select(F.col("tag_id").alias("_o")), F.col("tag_id") == F.col("_o"),
                              "left_anti"), out)
    return orphans.select("tag_id", "name")


TAG_ORPHAN_SWEEP_SQL = """
SELECT tag_id, name FROM tags t WHERE NOT EXISTS (SELECT 1 FROM tag_requests r WHERE r.name = t.name)
"""


def next_ids(names: DataFrame, start_after: int, out: str = "tag_id") -> DataFrame:
    """Give distinct ``names(name)`` increasing ids above ``start_after``, in name order."""
    numbered = number_rows(names, [F.col("name").asc()], out="_rn")
    return numbered.select("name", (F.lit(int(start_after)) + F.col("_rn")).cast("long").alias(out))


def max_id(tags: DataFrame) -> int:
    row = tags.agg(F.max("tag_id").alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"])


def requested_names(requests: DataFrame) -> DataFrame:
    """Names of requests not flagged deleted, without NULL, empty or blank names."""
    return requests.where(~F.coalesce(F.col("deleted"), F.lit(False)) & ~is_blank(F.col("name")))


def get_or_create(tags: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(result, dictionary, rejected)`` for distinct ``names(name)`` against ``tags``.

    ``result(name, tag_id, created)``; ``dictionary`` is ``tags`` plus the
    created rows; ``rejected`` are names longer than the limit.
    """
    too_long = F.char_length("name") > MAX_NAME_LENGTH
    distinct = names.select("name").distinct()
    rejected = distinct.where(too_long)
    wanted = distinct.where(~too_long)
    found = wanted.join(tags.select("name", "tag_id"), "name").withColumn("created", F.lit(False))
    missing = wanted.join(tags.select("name"), "name", "left_anti")
    created = next_ids(missing, max_id(tags)).withColumn("created", F.lit(True))
    result = found.unionByName(created)
    dictionary = tags.select("tag_id", "name").unionByName(created.select("tag_id", "name"))
    return result, dictionary, rejected


def tag_get_or_create(spark: SparkSession, base: str, out: str | None = None,
                      tags: DataFrame | None = None) -> DataFrame:
    """An id for every distinct requested name, creating missing tags; writes the new dictionary.

    ``tags`` defaults to the stored dictionary; passing the dictionary a
    previous run wrote makes the rerun return the same ids, none created.
    """
    out = out or work_path(spark, "tag_get_or_create")
    tags = _tags(spark, base) if tags is None else tags
    result, _, rejected = get_or_create(tags, requested_names(_requests(spark, base)))
    write_table(result, f"{out}/result")
    write_table(rejected, f"{out}/rejected")
    written = read_written(spark, f"{out}/result", result.schema)
    write_table(tags.select("tag_id", "name").unionByName(
        written.where("created").select("tag_id", "name")), f"{out}/tags")
    return written.select("name", "tag_id", "created")


def tag_merge_requests(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply the latest request per exact name to the dictionary and return the changed rows.

    Deleted requests remove existing tags; other requests insert missing
    names with new ids. One request wins per name, so every target row is
    changed by at most one source row.
    """
    out = out or work_path(spark, "tag_merge_requests")
    tags = _tags(spark, base)
    req = _requests(spark, base).where(F.col("name").isNotNull() & (F.col("name") != ""))
    latest = req.groupBy("name").agg(F.max(F.struct("requested_at", "req_id", "deleted")).alias("_m"))
    latest = latest.select("name", F.coalesce(F.col("_m.deleted"), F.lit(False)).alias("deleted"))
    dup = tags.groupBy("name").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
    matched = latest.join(tags.select("name", "tag_id"), "name", "left")
    deletes = matched.where(F.col("tag_id").isNotNull() & F.col("deleted")).select(
        F.lit("DELETE").alias("action"), "tag_id", "name")
    fresh = matched.where(F.col("tag_id").isNull() & ~F.col("deleted")).select("name")
    inserts = next_ids(fresh, max_id(tags)).select(F.lit("INSERT").alias("action"), "tag_id", "name")
    changes = deletes.unionByName(inserts)
    if not dup.isEmpty():
        raise ValueError("tag names are not unique; a request would change several tags")
    write_table(changes, f"{out}/changes")
    written = read_written(spark, f"{out}/changes", changes.schema)
    gone = written.where(F.col("action") == "DELETE").select(F.col("tag_id").alias("_d"))
    kept = tags.join(gone, F.col("tag_id") == F.col("_d"), "left_anti").select("tag_id", "name")
    write_table(kept.unionByName(written.where(F.col("action") == "INSERT").select("tag_id", "name")), f"{out}/tags")
    return written.select("action", "tag_id", "name")


def tag_fuzzy_match(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Dictionary tags whose trigram similarity to each distinct requested name reaches ``threshold``."""
    names = _requests(spark, base).select("name").where(F.col("name").isNotNull()).distinct()
    left = names.select(F.col("name").alias("rid"), trigram_set(F.col("name")).alias("tokens"))
    right = _tags(spark, base).select(F.col("tag_id").alias("rid"), trigram_set(F.col("name")).alias("tokens"))
    pairs = similar_pairs(left, right, threshold)
    return pairs.select(F.col("left_id").alias("name"), F.col("right_id").alias("tag_id"), "similarity")


def _sql_trigrams(col: str) -> str:
    return (f"list_distinct(flatten(list_transform(regexp_extract_all(lower({col}), '[\\pL\\pN]+'), "
            f"lambda w: list_transform(range(1, length(w) + 2), lambda i: substring('  ' || w || ' ', i, 3)))))")


TAG_FUZZY_MATCH_SQL = f"""
WITH n AS (SELECT DISTINCT name, {_sql_trigrams('name')} AS g FROM tag_requests WHERE name IS NOT NULL),
t AS (SELECT tag_id, {_sql_trigrams('name')} AS g FROM tags),
s AS (SELECT n.name, t.tag_id,
        CASE WHEN len(list_distinct(list_concat(n.g, t.g))) = 0 THEN 0.0
             ELSE len(list_intersect(n.g, t.g)) / len(list_distinct(list_concat(n.g, t.g))) END AS similarity
      FROM n, t)
SELECT name, tag_id, similarity FROM s WHERE similarity >= 0.3
"""


def uuid_fields(u) -> dict:
    """Version, variant and node fields of a hyphenated UUID text column."""
    version = F.conv(F.substring(u, 15, 1), 16, 10).cast("int")
    variant_bits = F.shiftright(F.conv(F.substring(u, 20, 1), 16, 10).cast("int"), 2)
    return {"version": version,
            "variant": F.when(variant_bits == 2, "rfc4122").when(variant_bits == 3, "reserved")
                        .otherwise("ncs"),
            "multicast": (F.conv(F.substring(u, 25, 2), 16, 10).cast("int").bitwiseAND(F.lit(1)) == 1)}


def tag_uuid_audit(spark: SparkSession, base: str) -> DataFrame:
    """Decode the tags' name-based keys and count them by version, variant and multicast bit.

    Every key should be version 5 with the RFC 4122 variant; any other group
    points at keys made another way.
    """
    keys = tag_uuid_keys(spark, base)
    fields = uuid_fields(F.col("uuid"))
    return (keys.select(*[c.alias(n) for n, c in fields.items()])
            .groupBy("version", "variant", "multicast").agg(F.count(F.lit(1)).alias("keys")))


def tag_requested_known(spark: SparkSession, base: str) -> DataFrame:
    """Names that are both in the dictionary and requested (set intersection, exact text)."""
    known = _tags(spark, base).select("name")
    requested = _requests(spark, base).select("name").where(F.col("name").isNotNull())
    return known.intersect(requested)


TAG_REQUESTED_KNOWN_SQL = "SELECT name FROM tags INTERSECT SELECT name FROM tag_requests WHERE name IS NOT NULL"
