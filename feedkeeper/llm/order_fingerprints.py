"""Fingerprints of texts that follow edit distance: order MinHash.

A text's k-mers (``K`` bytes of UTF-8) are numbered by occurrence, so that repeats count, and
hashed. The hash's leading bits deal them to slots. In each slot the two least hashes are selected,
put back into text order, and hashed together; moved text therefore changes the fingerprint, as it
changes the edit distance, though the set of k-mers stays the same. The share of equal slots
estimates the likeness of two texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.batches import slices

K = 5
SLOTS = 64
SLOT_SHIFT = np.uint64(64 - 6)  # 64 slots take 6 bits
PLACE = np.uint64((1 << 28) - 1)
TOGETHER = 1 << 18
MULTIPLIERS = np.array([0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)  # of a common 64-bit mixing function


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = x ^ (x >> np.uint64(33))
    for m in MULTIPLIERS:
        x = x * m
        x ^= x >> np.uint64(33)
    return x


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """One row of ``SLOTS`` 16-bit values for each text; 0 marks a slot without k-mers."""
    out = np.zeros(len(texts) * SLOTS, np.uint16)
    sizes = np.array([max(len(t), K) - K + 1 if t else 0 for t in texts])
    ends = np.cumsum(sizes)
    n = int(sizes.sum())
    if not n:
        return out.reshape(-1, SLOTS)
    text = np.repeat(np.arange(len(texts)), sizes)
    data = np.frombuffer(b"".join(t.ljust(K, b"\0") for t in texts if t) + bytes(8), np.uint8)
    at = np.arange(n) + (np.cumsum(sizes > 0) - 1)[text] * (K - 1)
    kmers = data[at].astype(np.uint64)
    for i in range(1, K):
        kmers |= data[at + i].astype(np.uint64) << np.uint64(8 * i)
    # The low bits of each hash give way to the k-mer's place, so that one sort orders by both.
    ordered = (mix(kmers) & ~PLACE) | np.arange(n, dtype=np.uint64)

    def sort_each() -> None:
        for start, end in zip((ends - sizes).tolist(), ends.tolist()):
            ordered[start:end].sort()

    sort_each()
    hashes = ordered & ~PLACE
    begins = np.empty(n, bool)
    begins[0] = True
    begins[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    again = np.flatnonzero(~begins)
    if len(again):
        occurrence = again - np.maximum.accumulate(np.where(begins, np.arange(n), 0))[again]
        numbered = mix(hashes[again] + occurrence.astype(np.uint64)) & ~PLACE
        ordered[again] = numbered | (ordered[again] & PLACE)
        sort_each()
    slot = text * SLOTS + (ordered >> SLOT_SHIFT).astype(np.int64)
    least = np.flatnonzero(np.diff(slot, prepend=-1))
    second = np.minimum(least + 1, n - 1)
    second = np.where(slot[second] == slot[least], second, least)
    a, b = ordered[least] & PLACE, ordered[second] & PLACE
    a, b = (mix(kmers[x.astype(np.int64)]) for x in (np.minimum(a, b), np.maximum(a, b)))
    out[slot[least]] = (mix(a * np.uint64(3) + b) >> np.uint64(48)) | np.uint64(1)
    return out.reshape(-1, SLOTS)


def hex_fingerprints(texts: list[bytes | None]) -> list[str | None]:
    """Fingerprints as hexadecimal strings, worked out for about ``TOGETHER`` bytes at a time."""
    out, some, held = [], [], 0
    for t in [*texts, None]:
        if some and (held > TOGETHER or len(out) + len(some) == len(texts)):
            values = fingerprints([x or b"" for x in some]).astype(">u2")
            out += [None if x is None else v.tobytes().hex() for x, v in zip(some, values)]
            some, held = [], 0
        some.append(t)
        held += len(t or b"")
    return out


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints: ``columns`` maps a text column to its fingerprint's name.

    A fingerprint is a string of hexadecimal digits, four for each slot. A null text has none; an
    empty text has the one of all empty slots. Other columns and repeated rows are kept.
    """
    kept = [c for c in df.columns if c not in columns]
    fields = [df.schema[c] for c in kept]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), *(f"`{c}` string" for c in columns.values())])
    first = next(iter(columns))

    def run(batches):
        for batch in batches:
            for part in slices(batch, first):
                prints = [
                    pa.array(hex_fingerprints(part[c].cast(pa.binary()).to_pylist()), pa.string())
                    for c in columns
                ]
                yield pa.record_batch([*(part[c] for c in kept), *prints], [*kept, *columns.values()])

    return df.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots among those that either fingerprint fills; 1 for two empty texts, null for null."""

    @F.pandas_udf("double")
    def share(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            if x is None or y is None:
                out.append(None)
                continue
            x, y = (np.frombuffer(bytes.fromhex(t), ">u2") for t in (x, y))
            filled = np.count_nonzero(x | y)
            out.append(np.count_nonzero((x == y) & (x > 0)) / filled if filled else 1.0)
        return pd.Series(out, dtype="float64")

    return share(a, b)
