r"""Tables as tab-separated text files that lose nothing.

One line per row, fields in column order. NULL is written ``\N``; within a value a backslash is written ``\\``, a tab
``\t``, a line feed ``\n`` and a carriage return ``\r``, as databases do in their text copy format. Lists, maps and
structs are written as JSON, binary values in base 64, and timestamps in UTC with their offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL = r"\N"
# Characters that would end a field or a line, and what stands for them; the backslash comes first.
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
NESTED = (T.ArrayType, T.MapType, T.StructType)
INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON = {"ignoreNullFields": "false", "timestampFormat": INSTANT}


def _text(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, NESTED):
        return F.to_json(value, JSON)
    if isinstance(kind, T.BinaryType):
        return F.base64(value)
    if isinstance(kind, T.TimestampType):
        return F.date_format(value, INSTANT)
    return value.cast("string")


def _value(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, NESTED):
        return F.from_json(text, kind, {**JSON, "mode": "FAILFAST"})
    if isinstance(kind, T.BinaryType):
        return F.unbase64(text)
    return text.cast(kind)


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _escaped(text: Column) -> Column:
    for plain, written in ESCAPES.items():
        text = _replace(text, plain, written)
    return F.coalesce(text, F.lit(NULL))


def _plain(field: Column) -> Column:
    # Escaped backslashes are first set apart as \s, which no field holds, so "\\n" can't be taken for a line feed.
    text = _replace(field, "\\\\", "\\s")
    for plain, written in {**ESCAPES, "\\": "\\s"}.items():
        if plain != "\\":
            text = _replace(text, written, plain)
    return F.when(field != NULL, _replace(text, "\\s", "\\"))


def write_delimited(df: DataFrame, path: str) -> str:
    """Write ``df`` as tab-separated text files at ``path``; returns the path."""
    fields = [_escaped(_text(F.col(f"`{f.name}`"), f.dataType)) for f in df.schema]
    df.select(F.concat_ws("\t", *fields).alias("value")).write.text(path, lineSep="\n")
    return path


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of tab-separated text files with the column names and types of ``schema``.

    A line with another number of fields, or a value that doesn't fit its type, stops the job.
    """
    parts = F.split(F.col("value"), "\t", -1)
    wrong = F.concat(F.lit(f"expected {len(schema)} fields: "), F.col("value"))
    parts = F.when(F.size(parts) == len(schema), parts).otherwise(F.raise_error(wrong).cast("array<string>"))
    lines = spark.read.text(path, lineSep="\n").select(parts.alias("f"))
    return lines.select(*[_value(_plain(F.col("f")[i]), f.dataType).alias(f.name) for i, f in enumerate(schema)])
