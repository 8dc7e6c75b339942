"""The corpus operators applied to whole tables of a folder, with the settings meant for production.

Each function takes ``(spark, base_dir)``. Vocabulary files are found in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm import quality
from feedkeeper.llm.line_spread import remove_widespread_lines
from feedkeeper.llm.near_duplicates import near_duplicates
from feedkeeper.llm.near_vectors import near_vectors
from feedkeeper.llm.packing import pack
from feedkeeper.llm.personal_data import KINDS, find_personal_data
from feedkeeper.llm.pieces import decode_pieces, encode_pieces
from feedkeeper.llm.repeats import remove_repeats
from feedkeeper.llm.secret_scan import scan_secrets
from feedkeeper.llm.token_counts import count_tokens
from feedkeeper.session import materialize, new_job_folder
from feedkeeper.sources.tables import read_table

CONTEXT_TOKENS = 1024
QUALITY_AT_LEAST = 0.3


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose word shingles are alike by 0.75 or more, and the one of each to keep."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of one label linked by a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))


def documents_without_widespread_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources repeat."""
    return remove_widespread_lines(read_table(spark, base_dir, "documents")).select("doc_id", "text", "removed_lines")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the documents, by a hash of the id, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    measured = materialize(quality.measure_texts(read_table(spark, base_dir, "documents")))
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    scored = quality.add_scores(measured, quality.fit_on(measured, labels, "quality"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_AT_LEAST).cast("int").alias("predicted"))


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and spans as ``kind:start:end``."""
    found = scan_secrets(read_table(spark, base_dir, "documents"), new_job_folder(spark, "secret-ledger"))
    spans = F.array_join(F.transform("found", lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind: str):
        return F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def find_personal_data_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: undisguised counts by kind, and spans as ``kind:start:end``, disguised ones added."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    plain = F.filter("found", lambda x: ~x.disguised)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = count_tokens(read_table(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = pack(read_table(spark, base_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    model = vocabulary("piece_bpe_32k.model")
    coded = decode_pieces(encode_pieces(read_table(spark, base_dir, "documents"), model), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document when each byte in a string of 200 bytes that occurs twice is removed."""
    cut = remove_repeats(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
