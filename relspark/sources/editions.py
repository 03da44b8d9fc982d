"""Partitioned Parquet tables whose partitions can be replaced while the others stay as they are.

A change writes the whole new content of the partitions it touches into a folder of its own, an edition. A small file
in ``_commits`` then puts the edition in force: from there on a read takes each partition from the newest edition that
replaced it. That one file is the only switch, so a job that stops at any point before it leaves the table unchanged,
and no row is ever seen in two partitions or in none. Nothing is deleted or overwritten; earlier editions stay until
somebody removes them. One job at a time may change a table.

    table/edition=1/partition=y2024m02/part-*.parquet
    table/edition=2/partition=y2024m02/part-*.parquet
    table/_commits/000001.json, 000002.json
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from relspark.sources.fs import list_dirs, list_files, read_text, write_new_text

COLUMN = "partition"


def commits(spark: SparkSession, path: str) -> list[dict]:
    """What each change did, oldest first: ``edition``, ``change``, and ``filled`` and ``emptied`` partitions."""
    names = [n for n in list_files(spark, f"{path}/_commits") if n.endswith(".json")]
    return [json.loads(read_text(spark, f"{path}/_commits/{n}")) for n in names]


def partition_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder in force of every partition that holds rows."""
    folders: dict[str, str] = {}
    for c in commits(spark, path):
        for name in c["emptied"]:
            folders.pop(name, None)
        for name in c["filled"]:
            folders[name] = f"{path}/edition={c['edition']}/{COLUMN}={quote(name, safe=' ')}"
    return folders


def read_partitions(spark: SparkSession, path: str, schema, only: Iterable[str] | None = None) -> DataFrame:
    """The rows of the table, or of the partitions ``only``; other partitions are not even listed."""
    folders = partition_folders(spark, path)
    chosen = sorted(folders[n] for n in (folders if only is None else set(only) & set(folders)))
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*chosen).select(schema.names)


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame, replaced: Iterable[str] = (),
                       change: str = "") -> None:
    """Make ``rows`` the whole content of the partitions ``replaced`` and of all others they name.

    ``rows`` carry their partition in the column ``partition``. ``change`` names the change in its commit. The first
    call makes the table.
    """
    number = 1 + max((int(n.split("=")[1]) for n in list_dirs(spark, path) if n.startswith("edition=")), default=0)
    folder = f"{path}/edition={number}"
    # one shuffle brings a partition's rows together, in several tasks when they are many, so few files are written
    rows.hint("rebalance", COLUMN).write.partitionBy(COLUMN).parquet(folder)
    filled = [r[0] for r in spark.read.schema(rows.schema).parquet(folder).select(COLUMN).distinct().collect()]
    done = {"edition": number, "change": change, "filled": sorted(filled), "emptied": sorted(set(replaced) - set(filled))}
    write_new_text(spark, f"{path}/_commits/{len(commits(spark, path)) + 1:06d}.json", json.dumps(done))


def has_change(spark: SparkSession, path: str, change: str) -> bool:
    return any(c["change"] == change for c in commits(spark, path))
