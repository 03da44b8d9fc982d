"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base)``, where ``base`` is the folder of the tables, and returns the documents
that go on with their columns; the last returns packed token pieces. ``run`` writes every stage's result under
the session's checkpoint folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm import near_duplicates, packing, resampling, shared_passages, word_languages
from relspark.session import work_path
from relspark.sources.tables import read_table

LEAST_LANGUAGE_SHARE = 0.35
NEAR_PERCENT = 80


def keep_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that resemble low-quality or toxic text more than clean text."""
    kept = resampling.resample(docs, read_table(spark, base, "labels"))
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def keep_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without letters and those in which no language leads."""
    found = word_languages.identify(docs, word_languages.train(docs))
    kept = found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SHARE))
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    kept = near_duplicates.near_duplicates(docs, NEAR_PERCENT).where("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages of 50 and more words that stand in an earlier document; the documents stay."""
    texts = shared_passages.without_repeats(docs, keep_layout=True).select("doc_id", F.col("kept").alias("text"))
    new = docs.drop("text").join(texts, "doc_id")
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.length("text").cast("long"))
    return new.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("quality", keep_quality),
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
