"""Bill-of-materials jobs over ``part_links`` (parent-child edges with quantities).

Walks run as one distributed join per level (:mod:`relspark.operators.graph`),
each level checkpointed. A walk that must stop before repeating a part on its
own path carries the path as an array; reachability jobs that only need each
part once use the distinct walk, which anti-joins parts already reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.operators.graph import cycle_members, reach, recurse, union_all
from relspark.operators.ordering import number_rows
from relspark.session import work_path
from relspark.sources.tables import read_table, read_written, write_table


def _links(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "part_links")


def tree_edges(links: DataFrame) -> DataFrame:
    """Every link with a parent, as ``(link_id, parent, child, qty, pos)``."""
    return (links.where(F.col("parent_part_no").isNotNull())
            .select("link_id", F.col("parent_part_no").alias("parent"), F.col("part_no").alias("child"), "qty", "pos"))


def top_assemblies(links: DataFrame) -> DataFrame:
    """Parts listed on a row with no parent."""
    return links.where(F.col("parent_part_no").isNull()).select(F.col("part_no").alias("top")).distinct()


def bom_explode(spark: SparkSession, base: str) -> DataFrame:
    """Units of every part needed per top assembly: the sum over paths of the product of quantities."""
    links = _links(spark, base)
    edges = (tree_edges(links).groupBy("parent", "child").agg(F.max(F.struct("link_id", "qty")).alias("_m"))
             .select("parent", "child", F.col("_m.qty").alias("qty"))
             .where(F.col("qty") > 0))
    seed = top_assemblies(links).select(
        "top", F.col("top").alias("part"), F.lit(1).cast("decimal(38,0)").alias("units"),
        F.array(F.col("top")).alias("path"))

    def step(level: DataFrame) -> DataFrame:
        nxt = level.join(edges, level["part"] == edges["parent"]).where(~F.array_contains("path", F.col("child")))
        return nxt.select("top", F.col("child").alias("part"),
                          (F.col("units") * F.col("qty")).cast("decimal(38,0)").alias("units"),
                          F.array_append("path", F.col("child")).alias("path"))

    levels = recurse(seed, step)
    if len(levels) == 1:
        walked = levels[0].limit(0)
    else:
        walked = union_all(levels[1:])
    return (walked.groupBy(F.col("top").alias("top_part_no"), F.col("part").alias("part_no"))
            .agg(F.sum("units").cast("decimal(38,0)").alias("units")))


BOM_EXPLODE_SQL = """
WITH RECURSIVE e AS (
  SELECT parent_part_no AS parent, part_no AS child, arg_max(qty, link_id) AS qty
  FROM part_links WHERE parent_part_no IS NOT NULL GROUP BY 1, 2),
f AS (SELECT * FROM e WHERE qty > 0),
w(top, part, units, path) AS (
  SELECT DISTINCT part_no, part_no, CAST(1 AS HUGEINT), [part_no] FROM part_links WHERE parent_part_no IS NULL
  UNION ALL
  SELECT w.top, f.child, w.units * f.qty, list_append(w.path, f.child)
  FROM w JOIN f ON f.parent = w.part WHERE NOT list_contains(w.path, f.child))
SELECT top AS top_part_no, part AS part_no, CAST(sum(units) AS DECIMAL(38,0)) AS units
FROM w WHERE len(path) > 1 GROUP BY 1, 2
"""


def part_descendants(spark: SparkSession, base: str) -> DataFrame:
    """Every part under each top assembly (the top at depth 0) with its fewest edges."""
    links = _links(spark, base)
    edges = tree_edges(links).select(F.col("parent").alias("src"), F.col("child").alias("dst"))
    seeds = top_assemblies(links).select(F.col("top").alias("root"), F.col("top").alias("node"))
    return reach(edges, seeds).select(F.col("root").alias("top_part_no"), F.col("node").alias("part_no"),
                                      F.col("depth").cast("int").alias("depth"))


PART_DESCENDANTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT parent_part_no AS src, part_no AS dst FROM part_links WHERE parent_part_no IS NOT NULL),
w(top, part, depth, path) AS (
  SELECT DISTINCT part_no, part_no, 0, [part_no] FROM part_links WHERE parent_part_no IS NULL
  UNION ALL
  SELECT w.top, e.dst, w.depth + 1, list_append(w.path, e.dst) FROM w JOIN e ON e.src = w.part
  WHERE NOT list_contains(w.path, e.dst))
SELECT top AS top_part_no, part AS part_no, CAST(min(depth) AS INTEGER) AS depth FROM w GROUP BY 1, 2
"""


def part_outline(spark: SparkSession, base: str) -> DataFrame:
    """Depth-first outline of each top assembly, one row per path, siblings in ``pos`` order.

    Each path carries the ``(pos, part_no, link_id)`` keys of its links; the
    depth-first number is the row's rank by that key array per top, computed
    with the range-partitioned numbering, so a large assembly is not one task.
    """
    links = _links(spark, base)
    edges = tree_edges(links)
    seed = top_assemblies(links).select(
        "top", F.col("top").alias("part"), F.lit(None).cast("long").alias("parent"), F.lit(0).alias("level"),
        F.array(F.col("top")).alias("path"),
        F.array().cast("array<struct<pos:int,part_no:bigint,link_id:bigint>>").alias("sort_key"))

    def step(level: DataFrame) -> DataFrame:
        nxt = level.join(edges, level["part"] == edges["parent"]).where(~F.array_contains("path", F.col("child")))
        return nxt.select("top", F.col("child").alias("part"), F.col("part").alias("parent"),
                          (F.col("level") + 1).alias("level"), F.array_append("path", F.col("child")).alias("path"),
                          F.array_append("sort_key", F.struct(F.col("pos").alias("pos"), F.col("child").alias("part_no"),
                                                              F.col("link_id").alias("link_id"))).alias("sort_key"))

    walked = union_all(recurse(seed, step))
    numbered = number_rows(walked, [F.col("sort_key").asc()], partition_by=["top"], out="seq")
    return numbered.select(F.col("top").alias("top_part_no"), "seq", F.col("part").alias("part_no"),
                           F.col("parent").alias("parent_part_no"), F.col("level").cast("int").alias("level"),
                           F.array_join(F.transform("path", lambda p: p.cast("string")), "~").alias("branch"))


PART_OUTLINE_SQL = """
WITH RECURSIVE e AS (SELECT link_id, parent_part_no AS parent, part_no AS child, pos FROM part_links
                     WHERE parent_part_no IS NOT NULL),
w(top, part, parent, level, path, k) AS (
  SELECT DISTINCT part_no, part_no, CAST(NULL AS BIGINT), 0, [part_no],
         CAST([] AS STRUCT(pos INTEGER, part_no BIGINT, link_id BIGINT)[])
  FROM part_links WHERE parent_part_no IS NULL
  UNION ALL
  SELECT w.top, e.child, w.part, w.level + 1, list_append(w.path, e.child),
         list_append(w.k, {'pos': e.pos, 'part_no': e.child, 'link_id': e.link_id})
  FROM w JOIN e ON e.parent = w.part WHERE NOT list_contains(w.path, e.child))
SELECT top AS top_part_no, row_number() OVER (PARTITION BY top ORDER BY k) AS seq, part AS part_no,
  parent AS parent_part_no, CAST(level AS INTEGER) AS level, array_to_string(path, '~') AS branch
FROM w
"""


def part_cycle_report(spark: SparkSession, base: str) -> DataFrame:
    """Parts that can reach themselves, with the size of their strongly connected set."""
    edges = tree_edges(_links(spark, base)).select(F.col("parent").alias("src"), F.col("child").alias("dst"))
    return cycle_members(edges).select(F.col("node").alias("part_no"), F.col("scc_size").alias("cycle_size"))


PART_CYCLE_REPORT_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT parent_part_no AS src, part_no AS dst FROM part_links WHERE parent_part_no IS NOT NULL),
r(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM r JOIN e ON e.src = r.dst)
SELECT a.src AS part_no, count(*) AS cycle_size
FROM r a JOIN r b ON a.dst = b.src AND b.dst = a.src
WHERE a.src IN (SELECT src FROM r WHERE src = dst)
GROUP BY a.src
"""


def part_links_fk_audit(spark: SparkSession, base: str) -> DataFrame:
    """Links whose parent never appears as a ``part_no``."""
    links = _links(spark, base)
    known = links.select(F.col("part_no").alias("_known")).distinct()
    return (links.where(F.col("parent_part_no").isNotNull())
            .join(known, F.col("parent_part_no") == F.col("_known"), "left_anti")
            .select("link_id", "parent_part_no", "part_no"))


PART_LINKS_FK_AUDIT_SQL = """
SELECT link_id, parent_part_no, part_no FROM part_links l
WHERE parent_part_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM part_links k WHERE k.part_no = l.parent_part_no)
"""


def default_root(links: DataFrame) -> int | None:
    """The smallest top assembly, used when no root part is given."""
    row = top_assemblies(links).agg(F.min("top").alias("m")).first()
    return None if row is None else row["m"]


def part_subtree_delete(spark: SparkSession, base: str, root: int | None = None,
                        out: str | None = None) -> DataFrame:
    """Delete every edge under ``root``; write the remaining edges and return the deleted ones."""
    out = out or work_path(spark, "part_subtree_delete")
    links = _links(spark, base)
    root = default_root(links) if root is None else root
    edges = tree_edges(links).select(F.col("parent").alias("src"), F.col("child").alias("dst"))
    seed = spark.createDataFrame([(root, root)], "root long, node long")
    subtree = reach(edges, seed).select(F.col("node").alias("_n"))
    doomed = F.col("parent_part_no") == F.col("_n")
    write_table(links.join(subtree, doomed, "left_anti"), f"{out}/remaining")
    write_table(links.join(subtree, doomed, "left_semi"), f"{out}/deleted")
    return read_written(spark, f"{out}/deleted", links.schema).select("link_id", "parent_part_no", "part_no")


PART_SUBTREE_DELETE_SQL = """
WITH RECURSIVE s(n) AS (
  SELECT min(part_no) FROM part_links WHERE parent_part_no IS NULL
  UNION
  SELECT l.part_no FROM s JOIN part_links l ON l.parent_part_no = s.n)
SELECT link_id, parent_part_no, part_no FROM part_links WHERE parent_part_no IN (SELECT n FROM s)
"""
