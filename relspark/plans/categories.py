"""Jobs over the category tree stored as dotted label paths (``category_paths``).

Rows whose path is empty or holds an empty label are not valid paths and are
skipped by every test. Subtree totals explode each path into its prefixes and
aggregate per prefix, a partial aggregate: the root prefix, which every row
shares, is summed map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.functions.paths import (common_proper_ancestor, find_run, is_valid, label_test, labels,
                                      matches_pattern, proper_prefix_of, split_path, starts_with)
from relspark.operators.ordering import rank_rows
from relspark.session import work_path
from relspark.sources.tables import read_table, read_written, write_table


def _paths(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "category_paths")


def _valid(spark: SparkSession, base: str) -> DataFrame:
    return _paths(spark, base).where(is_valid(F.col("path"))).withColumn("_labels", labels(F.col("path")))


_VALID_SQL = """valid AS (SELECT *, string_split(path, '.') AS labels FROM category_paths
  WHERE path <> '' AND NOT list_contains(string_split(path, '.'), ''))"""


def category_subtree(spark: SparkSession, base: str, p: str = "Top") -> DataFrame:
    """Paths at or below ``p`` (``descendant``) and proper prefixes of ``p`` (``ancestor``)."""
    target = split_path(p)
    v = _valid(spark, base)
    rel = (F.when(starts_with(F.col("_labels"), target), "descendant")
           .when(proper_prefix_of(F.col("_labels"), target), "ancestor"))
    return v.select("node_id", "path", rel.alias("relation")).where(F.col("relation").isNotNull())


CATEGORY_SUBTREE_SQL = f"""
WITH {_VALID_SQL}
SELECT node_id, path, CASE WHEN labels[1:1] = ['Top'] THEN 'descendant' ELSE 'ancestor' END AS relation
FROM valid WHERE labels[1:1] = ['Top']
"""


def category_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Items filed at or below every distinct valid path, ranked among sibling paths."""
    v = _valid(spark, base)
    prefixes = v.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size("_labels")),
        lambda k: F.array_join(F.slice(F.col("_labels"), F.lit(1), k), "."))).alias("path"), "item_count")
    items = prefixes.groupBy("path").agg(F.sum("item_count").alias("_items"))
    cats = v.select("path", F.size("_labels").cast("int").alias("depth"),
                    F.when(F.size("_labels") > 1,
                           F.array_join(F.slice("_labels", F.lit(1), F.size("_labels") - 1), "."))
                    .alias("_parent")).distinct()
    rolled = cats.join(items, "path").withColumn("items", F.coalesce("_items", F.lit(0)).cast("long"))
    ranked = rank_rows(rolled, ["items"], [F.col("items").desc()], partition_by=["_parent"],
                       rank_out="sibling_rank")
    return ranked.select("path", "depth", "items", "sibling_rank")


CATEGORY_ROLLUP_SQL = f"""
WITH {_VALID_SQL},
p AS (SELECT DISTINCT path, labels, len(labels) AS depth FROM valid),
t AS (SELECT p.path, p.depth, CASE WHEN p.depth > 1 THEN array_to_string(p.labels[1:p.depth - 1], '.') END AS parent,
        CAST(coalesce(sum(v.item_count), 0) AS BIGINT) AS items
      FROM p JOIN valid v ON v.labels[1:p.depth] = p.labels GROUP BY ALL)
SELECT path, CAST(depth AS INTEGER) AS depth, items,
  CAST(rank() OVER (PARTITION BY parent ORDER BY items DESC) AS INTEGER) AS sibling_rank FROM t
"""

DEFAULT_PATTERN = ["top@", "*", "Kari", "*{1}"]


def category_pattern_match(spark: SparkSession, base: str, pattern: list[str] | None = None) -> DataFrame:
    """Valid paths matching a whole-path label pattern."""
    pattern = DEFAULT_PATTERN if pattern is None else pattern
    return _valid(spark, base).where(matches_pattern(F.col("path"), pattern)).select("node_id", "path")


CATEGORY_PATTERN_MATCH_SQL = f"""
WITH {_VALID_SQL}
SELECT node_id, path FROM valid
WHERE lower(labels[1]) = 'top' AND len(labels) >= 3 AND labels[len(labels) - 1] = 'Kari'
"""


def category_label_search(spark: SparkSession, base: str, test: str = "Kari* & !Mosor@") -> DataFrame:
    """Valid paths whose labels satisfy a Boolean label test."""
    v = _valid(spark, base)
    return v.where(label_test(F.col("_labels"), test)).select("node_id", "path")


CATEGORY_LABEL_SEARCH_SQL = f"""
WITH {_VALID_SQL}
SELECT node_id, path FROM valid
WHERE len(list_filter(labels, lambda x: starts_with(x, 'Kari'))) > 0
  AND len(list_filter(labels, lambda x: lower(x) = 'mosor')) = 0
"""


def category_first_match(spark: SparkSession, base: str, p: str = "Top") -> DataFrame:
    """For each node with alternative paths, the first valid one at or below ``p``."""
    target = split_path(p)
    rows = _paths(spark, base).where(F.col("alt_paths").isNotNull())
    ok = F.filter("alt_paths", lambda e: is_valid(e) & starts_with(labels(e), target))
    return rows.select("node_id", F.try_element_at(ok, F.lit(1)).alias("first_match"))


CATEGORY_FIRST_MATCH_SQL = """
SELECT node_id, list_filter(alt_paths, lambda e: e <> '' AND NOT list_contains(string_split(e, '.'), '')
                                   AND string_split(e, '.')[1:1] = ['Top'])[1] AS first_match
FROM category_paths WHERE alt_paths IS NOT NULL
"""


def category_move_subtree(spark: SparkSession, base: str, old_prefix: str = "Top.Kari",
                          new_prefix: str = "Top.Moved", out: str | None = None) -> DataFrame:
    """Re-root every valid path under ``old_prefix`` below ``new_prefix``; write the table."""
    out = out or work_path(spark, "category_move_subtree")
    old, new = split_path(old_prefix), split_path(new_prefix)
    rows = _paths(spark, base)
    labs = labels(F.col("path"))
    moved = F.array_join(F.concat(F.array(*[F.lit(x) for x in new]).cast("array<string>"),
                                  F.slice(labs, len(old) + 1, F.greatest(F.size(labs) - len(old), F.lit(0)))), ".")
    hit = is_valid(F.col("path")) & starts_with(labs, old)
    rewritten = rows.withColumn("path", F.when(hit, moved).otherwise(F.col("path")))
    write_table(rewritten, out)
    return read_written(spark, out, rewritten.schema).select("node_id", F.col("path").alias("new_path"))


CATEGORY_MOVE_SUBTREE_SQL = """
SELECT node_id, CASE WHEN path <> '' AND NOT list_contains(string_split(path, '.'), '')
                          AND string_split(path, '.')[1:2] = ['Top', 'Kari']
                     THEN array_to_string(list_concat(['Top', 'Moved'], string_split(path, '.')[3:]), '.')
                     ELSE path END AS new_path
FROM category_paths
"""


def category_label_find(spark: SparkSession, base: str, run: list[str] | None = None,
                        offset: int = 0) -> DataFrame:
    """0-based position of the first occurrence of a label run in each valid path, or -1."""
    run = ["Kari", "Mosor"] if run is None else run
    v = _valid(spark, base)
    return v.select("node_id", find_run(F.col("_labels"), run, offset).alias("pos"))


CATEGORY_LABEL_FIND_SQL = f"""
WITH {_VALID_SQL}
SELECT node_id, CAST(coalesce(list_min(list_filter(range(0, len(labels) - 1),
         lambda i: labels[i + 1] = 'Kari' AND labels[i + 2] = 'Mosor')), -1) AS INTEGER) AS pos
FROM valid
"""


def category_common_ancestor(spark: SparkSession, base: str) -> DataFrame:
    """Longest common proper ancestor of each node's path and its valid alternative paths."""
    rows = _paths(spark, base).where(is_valid(F.col("path")) & F.col("alt_paths").isNotNull())
    alts = F.transform(F.filter("alt_paths", lambda e: is_valid(e)), lambda e: labels(e))
    every = F.concat(F.array(labels(F.col("path"))), alts)
    return rows.select("node_id", common_proper_ancestor(every).alias("lca"))


CATEGORY_COMMON_ANCESTOR_SQL = f"""
WITH {_VALID_SQL},
s AS (SELECT node_id, list_concat([labels], list_transform(list_filter(alt_paths,
          lambda e: e <> '' AND NOT list_contains(string_split(e, '.'), '')), lambda e: string_split(e, '.'))) AS ps
      FROM valid WHERE alt_paths IS NOT NULL),
m AS (SELECT node_id, ps, list_min(list_transform(ps, lambda p: len(p))) AS shortest FROM s),
k AS (SELECT node_id, ps, shortest,
        coalesce(list_min(list_filter(range(1, shortest + 1),
          lambda i: len(list_distinct(list_transform(ps, lambda p: p[i]))) > 1)) - 1, shortest) AS shared FROM m)
SELECT node_id, CASE WHEN least(shared, shortest - 1) > 0
                     THEN array_to_string(ps[1][1:least(shared, shortest - 1)], '.') END AS lca FROM k
"""
