"""Packs tokenised documents into sequences of one fixed length: concatenate and cut.

The ids of all documents form one long row of tokens, cut every ``length`` tokens. Each task writes
its documents' ids once, with their offsets inside the task; the tasks' token totals, summed in
order, turn these into offsets in the whole row. A document that crosses cuts becomes several pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.llm.batches import slices, texts_of
from feedkeeper.llm.token_counts import load_tokenizer
from feedkeeper.session import new_job_folder

KEPT_WORDS = 700_000
WORD_END = "</w>"
PUNCTUATION = frozenset(".,;:!?")  # each stands apart from the letters before it


class WordEncoder:
    """Ids of texts under a tokenizer that drops white space, so that words encode apart."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self.tokenizer = load_tokenizer(path)
        apart = [e.ids for e in self.tokenizer.encode_batch(["a b\nc", "a", "b", "c"], add_special_tokens=False)]
        if apart[0] != sum(apart[1:], []):
            raise ValueError("needs a tokenizer that drops white space")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith(WORD_END)]] = True
        self.kept_words = kept_words
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > self.kept_words:
            self.known.clear()
            new = set().union(*split)
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _learn(self, new: set[str]) -> None:
        """Encode new words: those of letters all in one text, told apart by the tokens that end words."""
        new, dotted = {w for w in new if "İ" not in w}, [w for w in new if "İ" in w]  # gets a mark of its own in lower case
        plain = {w for w in new if w.isalpha()}
        stopped = [w for w in new.difference(plain) if w[-1:] in PUNCTUATION and w[:-1].isalpha()]
        other = [*dotted, *(new.difference(plain, stopped) | {w[-1] for w in stopped})]
        letters = list(plain.union(w[:-1] for w in stopped).difference(self.known))
        ids = np.array(self.tokenizer.encode(" ".join(letters), add_special_tokens=False).ids, "<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(ends) == len(letters):
            ends = ends.tolist()
            self.known.update(zip(letters, map(ids.tobytes().__getitem__, map(slice, [0, *ends[:-1]], ends))))
        else:  # some letters are none to the tokenizer
            other += letters
        encoded = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(other, encoded))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1]]) for w in stopped)


@lru_cache(2)
def encoder(path: str, kept_words: int) -> WordEncoder:
    """The encoder of a vocabulary, shared by the tasks of one worker process."""
    return WordEncoder(path, kept_words)


def tokenise(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", kept_words: int = KEPT_WORDS
) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit, with ``end_id`` last), the task, and the ids before it there."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch):
                ids = [x + end for x in encoder(tokenizer_file, kept_words).encode(part["text"].to_pylist())]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.record_batch(
                    [part["doc_id"], pa.array(ids, pa.binary()), pa.array(sizes), pa.array(starts), pa.array([task] * len(ids), pa.int32())],
                    ["doc_id", "ids", "doc_tokens", "before", "task"],
                )

    texts = texts_of(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, ids binary, doc_tokens long, before long, task int")


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    kept_words: int = KEPT_WORDS,
) -> DataFrame:
    """One row per piece of a document: where it begins in the document (``start``) and in its sequence.

    Columns: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``; ``ids`` are
    little-endian 32-bit integers. All sequences are full but the last. A null or empty text packs
    as its end id alone; null ids and repeated rows are packed row by row; other columns are ignored.
    Each Python worker remembers the ids of ``kept_words`` words, about 250 bytes each; more save time.
    """
    spark = docs.sparkSession
    folder = new_job_folder(spark, "packing")
    tokenise(docs, tokenizer_file, end_id, id_col, text_col, kept_words).write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)
    totals = stored.groupBy("task").agg(F.sum("doc_tokens").alias("total"))
    in_order = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = totals.select("task", F.coalesce(F.sum("total").over(in_order), F.lit(0)).alias("tasks_before"))
    # One row of two numbers for each task of a stage: small whatever the tasks hold.
    placed = stored.join(F.broadcast(tasks), "task").withColumn("at", F.col("tasks_before") + F.col("before"))

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        end = F.least((sequence + 1) * length - F.col("at"), F.col("doc_tokens"))
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * length).alias("offset"),
        )

    first, last = (F.floor(x / length) for x in (F.col("at"), F.col("at") + F.col("doc_tokens") - 1))
    pieces = placed.select("doc_id", "doc_tokens", F.explode(F.transform(F.sequence(first, last), piece)).alias("piece"))
    return pieces.select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset")
