"""Turns a table of documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps, with the columns
of ``documents``; the last returns the packed pieces. ``run`` writes each stage's result as Parquet
and gives the next one what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm import quality
from feedkeeper.llm.line_spread import remove_widespread_lines
from feedkeeper.llm.near_duplicates import near_duplicates
from feedkeeper.llm.packing import pack
from feedkeeper.llm.queries import QUALITY_AT_LEAST, vocabulary
from feedkeeper.llm.secret_scan import redact_secrets
from feedkeeper.session import materialize, new_job_folder
from feedkeeper.sources.tables import read_table


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date, and only ``columns``."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    return docs.select(columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality model, learned from the labelled ones, rejects."""
    measured = materialize(quality.measure_texts(docs))
    model = quality.fit_on(measured, read_table(spark, base_dir, "labels"), "quality")
    poor = quality.add_scores(measured, model).where(F.col("score") < QUALITY_AT_LEAST).select("doc_id").distinct()
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)


def drop_widespread_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the lines that ten or more sources repeat out of the texts."""
    return _with_length(remove_widespread_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    others = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def redact_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts by the name of their kind."""
    return _with_length(redact_secrets(docs, new_job_folder(spark, "secret-ledger")), docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack all texts into sequences of 2,048 tokens, with small caches, as other stages' workers stay in memory."""
    return pack(docs, vocabulary("word_bpe_49k.json"), kept_words=150_000)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_widespread_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret scans", redact_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, base_dir, "documents")
    folder = new_job_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
