"""Removes every byte that lies in a string of ``LENGTH`` bytes which starts anywhere else too.

Each string is assigned to its anchor: the least hashed run of ``ANCHOR`` bytes in it, which equal
strings share. Neighbouring strings mostly have the same anchor, so a text falls into stretches, one
for about a hundred bytes. Stretches that occur twice are repeated whole. Only where one anchor
stands in different surroundings, at the edges of a repeated passage, are single strings compared:
the stretches' bytes are brought together by anchor, which takes far less room than all their strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.batches import map_texts, slices, texts_of
from feedkeeper.llm.order_fingerprints import mix
from feedkeeper.llm.shingles import POWERS, TOGETHER, powers
from feedkeeper.session import new_job_folder

LENGTH = 200
ANCHOR = 40
# So many pieces of an anchor are compared in one task; the strings of others are shuffled one by one.
TOGETHER_MOST = 4096
PLACE = np.uint64((1 << 28) - 1)
VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class Hashes:
    """Hashes of any stretch of some bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        up, self.down = POWERS if len(data) < len(POWERS[0]) else powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.down[start])


def least_in_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    rows = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def _stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Of all stretches: text, first string's start in it, number of strings, anchor's and stretch's hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array(list(map(len, texts)))
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = Hashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    keys = (hashes.of(places, ANCHOR) & ~PLACE) | (PLACE - places.astype(np.uint64))
    anchor = (PLACE - (least_in_each(keys, LENGTH - ANCHOR + 1) & PLACE)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = np.flatnonzero(text[: len(anchor)] == text[LENGTH - 1 :])
    begins = np.flatnonzero((np.diff(anchor[inside], prepend=-1) != 0) | (np.diff(inside, prepend=-2) != 1))
    count = np.diff(begins, append=len(inside))
    start = inside[begins]
    base = (np.cumsum(sizes) - sizes)[text[start]]
    return text[start], start - base, count, hashes.of(anchor[start], ANCHOR).view(np.int64), hashes.of(start, count + LENGTH - 1).view(np.int64)


def stretches(texts: DataFrame) -> DataFrame:
    """``place, start, count, anchor, stretch`` of every stretch of ``texts`` (``place, text``)."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, some, held, first = [], [], 0, 0
        every = batch["text"].cast(pa.binary()).to_pylist()
        for i, t in enumerate([*every, None]):
            if some and (t is None or held + len(t) > TOGETHER):
                text, *rest = _stretches(some)
                found.append((text + first, *rest))
                some, held, first = [], 0, i
            if t is not None:
                some.append(t)
                held += len(t)
        text, start, count, anchor, stretch = map(np.concatenate, zip(*found))
        return pa.record_batch(
            [batch["place"].take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor), pa.array(stretch)],
            ["place", "start", "count", "anchor", "stretch"],
        )

    return map_texts(texts, work, "place long, start int, count int, anchor long, stretch long")


def pieces_of(texts: DataFrame) -> DataFrame:
    """``anchor, stretch, stretches, piece``: the bytes of the stretches listed in column ``these``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        these = batch["these"].flatten()
        start, count = (these.field(k).to_pylist() for k in range(2))
        of = np.repeat(np.arange(batch.num_rows), batch["these"].value_lengths().to_numpy()).tolist()
        every = batch["text"].cast(pa.binary()).to_pylist()
        piece = pa.array([every[t][s : s + n + LENGTH - 1] for t, s, n in zip(of, start, count)], pa.binary())
        return pa.record_batch([*(these.field(k) for k in range(2, 5)), piece], ["anchor", "stretch", "stretches", "piece"])

    return map_texts(texts, work, "anchor long, stretch long, stretches long, piece binary")


def _strings(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all strings in some pieces: piece, offset there and hash."""
    sizes = pc.binary_length(pieces).to_numpy().astype(np.int64)
    count = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(pieces)), count)
    offset = np.arange(len(piece)) - (np.cumsum(count) - count)[piece]
    data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
    return piece, offset, Hashes(data).of((np.cumsum(sizes) - sizes)[piece] + offset, LENGTH)


def repeated_within(pieces: DataFrame) -> DataFrame:
    """``anchor, stretch, first, number``: runs of strings that stand in several pieces of one anchor.

    The pieces of an anchor are compared in one task, so an anchor may have a limited number only.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_anchors(batches):
            piece, offset, strings = _strings(part["piece"])
            _, which, times = np.unique(strings, return_inverse=True, return_counts=True)
            again = times[which] > 1
            begins = again & ~(np.append(False, again[:-1]) & (offset > 0))
            first = np.flatnonzero(begins)
            number = np.bincount(np.cumsum(begins)[again] - 1, minlength=len(first))
            rows = pa.array(piece[first])
            yield pa.record_batch(
                [part["anchor"].take(rows), part["stretch"].take(rows), pa.array(offset[first].astype(np.int32)), pa.array(number.astype(np.int32))],
                ["anchor", "stretch", "first", "number"],
            )

    together = pieces.select("anchor", "stretch", "piece").repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(compare, "anchor long, stretch long, first int, number int")


def _whole_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by anchor, cut anew so that none ends within an anchor."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        changes = np.flatnonzero(np.diff(batch["anchor"].to_numpy()))
        end = int(changes[-1]) + 1 if len(changes) else 0
        if end:
            yield batch.slice(0, end)
        held = batch.slice(end)
    if held is not None and held.num_rows:
        yield held


def repeated_among(pieces: DataFrame, folder: str) -> DataFrame:
    """The same rows for anchors with any number of pieces, whose strings are listed one by one in ``folder``."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "piece"):
                piece, offset, strings = _strings(part["piece"])
                rows = pa.array(piece)
                yield pa.record_batch(
                    [part["anchor"].take(rows), part["stretch"].take(rows), pa.array(offset.astype(np.int32)), pa.array(strings.view(np.int64))],
                    ["anchor", "stretch", "first", "string"],
                )

    pieces.select("anchor", "stretch", "piece").mapInArrow(work, "anchor long, stretch long, first int, string long").write.parquet(folder)
    strings = pieces.sparkSession.read.parquet(folder)
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return strings.join(again, "string").select("anchor", "stretch", "first", F.lit(1).alias("number"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (spans of bytes, end exclusive) and ``kept`` (the other bytes).

    Texts are UTF-8 bytes; strings never cross texts; repeats within a text count, and rows are
    judged on the whole input. A null text is read as empty. Rows with a null id or a repeated id
    are rows like all others; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_job_folder(spark, "repeats")
    texts = texts_of(docs, id_col, text_col)
    # Equal texts have equal spans, so a text is known by its hash and marked once.
    keyed = texts.withColumn("place", F.xxhash64("text"))
    stretches(keyed.select("place", "text")).write.parquet(f"{folder}/stretches")
    every = spark.read.parquet(f"{folder}/stretches")
    # Most anchors stand in one place only; their stretches hold nothing that repeats.
    again = every.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    every.join(again, "anchor", "left_semi").write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    distinct = found.groupBy("anchor", "stretch").agg(F.count("*").alias("times"), F.min(F.struct("place", "start", "count")).alias("one"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    varied = distinct.groupBy("anchor").agg(F.count("*").alias("stretches")).where("stretches > 1")
    this = F.struct("one.start", "one.count", "anchor", "stretch", "stretches").alias("this")
    open_ = distinct.join(varied, "anchor").select(F.col("one.place").alias("place"), this)
    by_text = open_.groupBy("place").agg(F.collect_list("this").alias("these"))
    once = keyed.select("place", "text").join(by_text, "place").dropDuplicates(["place"])
    pieces_of(once).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    partly = repeated_within(pieces.where(F.col("stretches") <= TOGETHER_MOST)).union(
        repeated_among(pieces.where(F.col("stretches") > TOGETHER_MOST), f"{folder}/strings")
    )

    whole = distinct.where("times > 1").select("anchor", "stretch", F.lit(0).alias("first"), F.col("one.count").alias("number"))
    marks = found.join(whole.union(partly), ["anchor", "stretch"]).select("place", F.struct((F.col("start") + F.col("first")).alias("start"), "number").alias("mark"))
    marks = marks.groupBy("place").agg(F.collect_set("mark").alias("marks"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans, kept = [], []
        for text, marked in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["marks"].to_pylist()):
            covered = np.zeros(len(text) + 1, np.int32)
            for m in marked or []:
                covered[m["start"]] += 1
                covered[m["start"] + m["number"] - 1 + LENGTH] -= 1
            gone = np.cumsum(covered) > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            kept.append(np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes() if edges else text)
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        sizes = pc.binary_length(batch["text"]).cast(pa.int64())
        return pa.record_batch([batch["doc_id"], sizes, pa.array(spans, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    marked = keyed.join(marks, "place", "left").select("doc_id", "text", "marks")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(marked, cut, f"doc_id {kind}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
