"""Jobs over printer XML snapshots (``printer_docs``).

Documents are parsed once with ``from_xml`` in permissive mode against a
declared schema: a document that is not well formed keeps its text in a
corrupt-record column and yields no fields. Repeated ``job`` elements become an
array of structs, exploded with their position, so all parsing runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.operators.ordering import broadcast_if_small, number_rows
from relspark.session import work_path
from relspark.sources.tables import read_table, read_written, write_table

PRINTER_SCHEMA = ("_id string, name string, ip string, model string, "
                  "jobs struct<job: array<struct<_id: string, owner: string, pages: string, color: string>>>, "
                  "_corrupt_record string")

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"}

# Comments, character data and processing instructions can hold anything, closing tags too.
_OPAQUE = r"<!--[\s\S]*?-->|<!(\[)CDATA\[[\s\S]*?\]\]>|<\?[\s\S]*?\?>"


def ends_with_root(doc: Column) -> Column:
    """True when only white space, comments and instructions follow the printer element; the parser doesn't read on."""
    markup = F.regexp_replace(doc, _OPAQUE, "$1")  # a bracket stays of character data, which may not follow the root
    after = F.regexp_extract(markup, r"</printer\s*>([\s\S]*)", 1)
    return F.when(markup.rlike(r"</printer\s*>"), after.rlike(r"^\s*$")).otherwise(markup.rlike(r"/>\s*$"))


def parse_printers(docs: DataFrame) -> DataFrame:
    """``(doc_id, valid, x)`` where ``x`` is the parsed printer struct (NULL when invalid)."""
    x = F.from_xml(F.col("doc"), PRINTER_SCHEMA, XML_OPTIONS)
    parsed = docs.select("doc_id", x.alias("x"), ends_with_root(F.col("doc")).alias("ends"))
    valid = F.col("x").isNotNull() & F.col("x._corrupt_record").isNull() & F.col("ends")
    return parsed.select("doc_id", F.coalesce(valid, F.lit(False)).alias("valid"),
                         F.when(valid, F.col("x")).alias("x"))


def _jobs(x: Column) -> Column:
    return F.coalesce(x["jobs"]["job"], F.array().cast("array<struct<_id:string,owner:string,pages:string,color:string>>"))


def _int(text: Column) -> Column:
    return F.when(F.trim(text).rlike(r"^[+-]?[0-9]+$"), F.trim(text).try_cast("int"))


def _bool(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def printer_fields(spark: SparkSession, base: str) -> DataFrame:
    """Printer id, name, address, model, job count and first job owner per document."""
    p = parse_printers(read_table(spark, base, "printer_docs"))
    x = F.col("x")
    jobs = _jobs(x)
    return p.select("doc_id", "valid", x["_id"].alias("printer_id"), x["name"].alias("name"),
                    x["ip"].alias("ip"), x["model"].alias("model"),
                    F.when(F.col("valid"), F.size(jobs)).cast("int").alias("jobs"),
                    F.try_element_at(jobs, F.lit(1))["owner"].alias("first_owner"))


def printer_jobs(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per job element of each well-formed document, numbered from 1."""
    return _typed_jobs(parse_printers(read_table(spark, base, "printer_docs")))


def _typed_jobs(parsed: DataFrame, *more: Column) -> DataFrame:
    """One typed row per job element, numbered from 1, with the columns ``more`` of its document."""
    jobs = parsed.where("valid").select("doc_id", *more, F.posexplode(_jobs(F.col("x"))).alias("_pos", "_job"))
    j = F.col("_job")
    return jobs.select("*", (F.col("_pos") + 1).cast("int").alias("ordinal"), _int(j["_id"]).alias("job_id"),
                       j["owner"].alias("owner"), _int(j["pages"]).alias("pages"), _bool(j["color"]).alias("color")
                       ).drop("_pos", "_job")


def printer_relational_load(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load documents into the tables ``printers`` and ``jobs`` under ``out``; return the jobs.

    Every distinct printer id gets one new key. The printers are stored first, and the jobs take their keys from the
    stored table, so both agree whatever happens in between. Documents without a printer id are left out.
    """
    out = out or work_path(spark, "printer_relational_load")
    parsed = parse_printers(read_table(spark, base, "printer_docs")).where("valid and x._id is not null")
    printers = number_rows(parsed.select(F.col("x._id").alias("printer_id")).distinct(), [F.asc("printer_id")], out="printer_key")
    write_table(printers, f"{out}/printers")
    stored = read_written(spark, f"{out}/printers", printers.schema)
    jobs = (_typed_jobs(parsed, F.col("x._id").alias("printer_id")).join(broadcast_if_small(stored), "printer_id")
            .select("doc_id", "ordinal", "printer_id", "printer_key", "owner", "pages", "color"))
    write_table(jobs, f"{out}/jobs")
    return read_written(spark, f"{out}/jobs", jobs.schema)


def printer_owner_values(spark: SparkSession, base: str, pattern: str = "user_1") -> DataFrame:
    """Distinct job owners matching a case-insensitive pattern, with the documents naming each."""
    p = parse_printers(read_table(spark, base, "printer_docs")).where("valid")
    owners = p.select("doc_id", F.explode(_jobs(F.col("x"))["owner"]).alias("owner"))
    return (owners.where(F.col("owner").rlike("(?iu)" + pattern)).distinct()
            .groupBy("owner").agg(F.count(F.lit(1)).alias("docs")))
