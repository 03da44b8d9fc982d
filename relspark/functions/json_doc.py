"""JSON document columns: parse once into a VARIANT, then read typed fields.

A repeated key keeps its last value, as a ``jsonb`` column would. Spark rejects
duplicate keys unless ``spark.sql.variant.allowDuplicateKeys`` is on; jobs that
parse documents call :func:`allow_duplicate_keys` first.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def allow_duplicate_keys(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(doc: Column) -> tuple[Column, Column]:
    """``(variant, valid)`` where ``valid`` is true only for a text that is one well-formed JSON object.

    The parser stops at the end of the first value. Text behind it shows when the document is read as the only
    element of an array and as the only value of an object.
    """
    v = F.try_parse_json(doc)
    alone = (F.try_parse_json(F.concat(F.lit("["), doc, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"d":'), doc, F.lit("}"))).isNotNull())
    valid = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<") & alone, F.lit(False))
    return v, valid


def _path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def field_text(v: Column, key: str) -> Column:
    """Top-level ``key`` of an object variant as text (NULL when absent)."""
    return F.try_variant_get(v, _path(key), "string")


def contains_flat(v: Column, valid: Column, pattern: dict) -> Column:
    """``doc @> pattern`` for a flat pattern: every key present with an equal value of the same JSON type."""
    cond = valid
    for key, value in pattern.items():
        leaf = F.try_variant_get(v, _path(key), "variant")
        kind = F.schema_of_variant(leaf)
        if value is None:
            test = kind == F.lit("VOID")
        elif isinstance(value, bool):
            test = (kind == F.lit("BOOLEAN")) & (F.try_variant_get(leaf, "$", "boolean") == F.lit(value))
        elif isinstance(value, (int, float, Decimal)):
            numeric = kind.startswith("BIGINT") | kind.startswith("DECIMAL") | kind.startswith("DOUBLE") \
                | kind.startswith("INT") | kind.startswith("SMALLINT") | kind.startswith("TINYINT") \
                | kind.startswith("FLOAT")
            test = numeric & (F.try_variant_get(leaf, "$", "decimal(38,18)") == F.lit(Decimal(str(value))))
        elif isinstance(value, str):
            test = (kind == F.lit("STRING")) & (F.try_variant_get(leaf, "$", "string") == F.lit(value))
        else:
            raise ValueError("contains_flat takes a flat pattern of scalar values")
        cond = cond & F.coalesce(test, F.lit(False))
    return cond


class _Raw(str):
    """A JSON number kept as its source text."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _key_order(k: str):
    b = k.encode("utf-8")
    return (len(b), b)


def _dump(o) -> str:
    if isinstance(o, dict):
        items = sorted(o.items(), key=lambda kv: _key_order(kv[0]))
        return "{" + ", ".join(json.dumps(k, ensure_ascii=False) + ": " + _dump(v) for k, v in items) + "}"
    if isinstance(o, list):
        return "[" + ", ".join(_dump(v) for v in o) + "]"
    if isinstance(o, _Raw):
        return str(o)
    return json.dumps(o, ensure_ascii=False)


def canonical_text(doc: str | None) -> str | None:
    """Canonical compact text of a JSON object, or None when ``doc`` is not one.

    Last duplicate key wins; keys are ordered by UTF-8 length, then bytes;
    ``": "`` and ``", "`` separate; non-ASCII text is kept as is.
    """
    if doc is None:
        return None
    try:
        o = json.loads(doc, parse_float=_Raw, parse_int=_Raw, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(o, dict):
        return None
    return _dump(o)


@F.pandas_udf(T.StringType())
def canonical_json(docs: pd.Series) -> pd.Series:
    return docs.map(canonical_text)


_DIGITS = re.compile(r"(-?)0*([0-9]{1,10})")


def whole_number(value) -> int | None:
    """A JSON number or text of digits with an optional minus as a 32-bit integer, anything else as None."""
    found = _DIGITS.fullmatch(value) if isinstance(value, str) else None
    number = int(found[1] + found[2]) if found else None
    return number if number is not None and -1 << 31 <= number < 1 << 31 else None


def plain_text(value) -> str | None:
    """The content of a JSON text; other values give None. Half surrogate pairs become question marks."""
    if isinstance(value, str) and not isinstance(value, _Raw):
        return value.encode("utf-8", "replace").decode("utf-8")
    return None


READERS = {"int": (whole_number, pa.int32()), "string": (plain_text, pa.string())}


def array_objects(doc: Column, fields: dict[str, str]) -> Column:
    """The objects of a JSON array as an array of structs: ``ordinal``, their place from 1, and typed ``fields``.

    ``fields`` maps top-level keys to ``int`` or ``string``. The last value of a repeated key counts; a missing key or
    a value of another kind is NULL. Elements that are no objects are left out. A document that is NULL, no array or
    not one well-formed JSON text gives an empty array.
    """
    struct = pa.struct([("ordinal", pa.int32()), *[(name, READERS[kind][1]) for name, kind in fields.items()]])
    schema = "array<struct<ordinal:int," + ",".join(f"`{name}`:{kind}" for name, kind in fields.items()) + ">>"

    @F.arrow_udf(schema)
    def read(docs: pa.Array) -> pa.Array:
        ends, rows = [0], []
        for text in docs.to_pylist():
            try:
                found = json.loads(text or "null", parse_float=_Raw, parse_int=_Raw, parse_constant=_reject_constant)
            except (ValueError, RecursionError):
                found = None
            for i, item in enumerate(found if isinstance(found, list) else [], 1):
                if isinstance(item, dict):
                    rows.append({"ordinal": i, **{n: READERS[kind][0](item.get(n)) for n, kind in fields.items()}})
            ends.append(len(rows))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows, struct))

    return read(doc)
