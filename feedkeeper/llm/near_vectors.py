"""Near-duplicate vectors by cosine similarity: cross-polytope hashing with multiprobe buckets.

A fast Hadamard rotation spreads a vector over all coordinates; the corner of the cross-polytope
nearest to it is its greatest coordinate with its sign. ``ROTATIONS`` such corners make a bucket of
a table. A vector goes into the buckets of its two nearest corners of each rotation, so close
vectors on either side of a boundary still meet, and into ``TABLES`` tables. All vectors that meet
are compared exactly. Large buckets are compared block against block, each pair is counted only
in the first bucket it shares, and only counts and group links leave a task, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.batches import sorted_runs
from feedkeeper.llm.components import connected_components
from feedkeeper.llm.order_fingerprints import mix
from feedkeeper.session import materialize

TABLES, ROTATIONS = 6, 3
BLOCK = 512
SEED = 7


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width, h = len(x), x.shape[1], 1
    while h < width:
        halves = x.reshape(n, width // (2 * h), 2, h)
        x = np.concatenate([halves[:, :, :1] + halves[:, :, 1:], halves[:, :, :1] - halves[:, :, 1:]], axis=2).reshape(n, width)
        h *= 2
    return x / np.sqrt(width)


def corners(x: np.ndarray) -> np.ndarray:
    """The two nearest corners of each row, for each table and rotation: ``(rows, TABLES, ROTATIONS, 2)``, in order."""
    width = 1 << max(1, int(x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], size=(TABLES * ROTATIONS, 3, width))
    out = np.empty((len(x), TABLES * ROTATIONS, 2), np.int32)
    for k, three in enumerate(signs):
        y = x
        for s in three:
            y = hadamard(y * s)
        top = np.argpartition(-np.abs(y), 1, axis=1)[:, :2]
        out[:, k] = np.sort(2 * top + (np.take_along_axis(y, top, 1) > 0), axis=1)
    return out.reshape(len(x), TABLES, ROTATIONS, 2)


def bucket_keys(label: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Keys of buckets: ``chosen`` has a corner of each rotation in its last axis; tables are the axis before it."""
    shape = (-1,) + (1,) * (chosen.ndim - 2)
    key = label.astype(np.uint64).reshape(shape) * np.uint64(TABLES) + np.arange(TABLES, dtype=np.uint64).reshape((1, -1) + (1,) * (chosen.ndim - 3))
    for r in range(ROTATIONS):
        key = mix(key) + chosen[..., r].astype(np.uint64)
    return mix(key).view(np.int64)


def _buckets(label: np.ndarray, near: np.ndarray) -> np.ndarray:
    """All buckets of each row: every choice of one of two corners in each rotation."""
    picks = np.array(np.meshgrid(*[[0, 1]] * ROTATIONS)).reshape(ROTATIONS, -1).T
    chosen = np.stack([near[:, :, np.arange(ROTATIONS), p] for p in picks], axis=2)
    return bucket_keys(label, chosen).reshape(len(label), -1)


def _first_shared(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The one bucket in which a pair counts: in the first table where both meet, the least shared corners."""
    none = np.iinfo(np.int32).max
    shared = np.where((a == b[..., :1]) | (a == b[..., 1:]), a, none).min(axis=-1)
    table = np.argmax((shared < none).all(axis=-1), axis=1)
    return bucket_keys(label, shared)[np.arange(len(label)), table]


def _compare(bucket: int, block: np.ndarray, label: np.ndarray, x: np.ndarray, copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the vectors linked to it here, and the first row of its group."""
    links, group = np.zeros(len(x), np.int64), np.arange(len(x))
    a, b = np.nonzero(np.triu(x @ x.T >= least, 1))
    if block[0] != block[-1]:  # two blocks: pairs within one are compared elsewhere
        across = block[a] != block[b]
        a, b = a[across], b[across]
    if len(a):
        near = corners(x)
        for start in range(0, len(a), 1 << 16):
            part = slice(start, start + (1 << 16))
            counts = _first_shared(label[a[part]], near[a[part]], near[b[part]]) == bucket
            np.add.at(links, a[part][counts], copies[b[part][counts]])
            np.add.at(links, b[part][counts], copies[a[part][counts]])
        while True:
            before = group.copy()
            np.minimum.at(group, b, group[a])
            np.minimum.at(group, a, group[b])
            if (group == before).all():
                break
    return links, group


def near_vectors(
    vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: vectors of one label linked by a cosine of ``least`` or more.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the least id reachable.
    Rows whose label or vector is null, whose vector is zero or has null or non-finite components,
    or whose id is null link with nothing and are kept. Vectors of different lengths are never
    compared. Other columns are ignored.
    """
    rows = vectors.select(
        vectors[id_col].alias("vec_id"), vectors[vector_col].cast("array<double>").alias("vector"), vectors[label_col].cast("long").alias("label")
    )
    usable = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) & F.exists("vector", lambda v: v != 0)
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    # Equal vectors are one, with a number of copies.
    distinct = materialize(rows.where("usable").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                x, sizes = _rows(part["vector"])
                keys = np.empty((len(sizes), TABLES << ROTATIONS), np.int64)
                for n in np.unique(sizes):
                    own = sizes == n
                    keys[own] = _buckets(part["label"].to_numpy()[own] + (int(n) << 32), corners(_unit(x, sizes, own)))
                flat = pa.array(keys.ravel())
                yield pa.record_batch([part["id"], pa.FixedSizeListArray.from_arrays(flat, keys.shape[1]).cast(pa.list_(pa.int64()))], ["id", "buckets"])

    id_kind = rows.schema["vec_id"].dataType.simpleString()
    members = materialize(distinct.select("id", "label", "vector").mapInArrow(place, f"id {id_kind}, buckets array<long>")).select("id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    met = members.join(shared, "bucket").select("id", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = met.select("id", "bucket", "own", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
    groups = met.join(distinct, "id").repartition("bucket", "lo", "hi").sortWithinPartitions("bucket", "lo", "hi", "own")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_runs(batches, ["bucket", "lo", "hi"]):
            x, sizes = _rows(group["vector"])
            label = group["label"].to_numpy() + (sizes << 32)
            links, first = _compare(group["bucket"][0].as_py(), group["own"].to_numpy(), label, _unit(x, sizes, sizes > 0), group["copies"].to_numpy(), least)
            some = np.flatnonzero((links > 0) | (first != np.arange(len(first))))
            if len(some):
                yield pa.record_batch([group["id"].take(pa.array(some)), pa.array(links[some]), group["id"].take(pa.array(first[some]))], ["id", "links", "first"])

    found = materialize(groups.mapInArrow(compare, f"id {id_kind}, links long, first {id_kind}"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    placed = distinct.join(counts, "id", "left").join(components, "id", "left")
    placed = placed.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    linked = rows.where("usable").join(placed, ["label", "vector"]).select("vec_id", "links", "component")
    every = linked.union(rows.where("NOT usable").select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return every.select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"), F.coalesce(F.col("vec_id") == F.col("component"), F.lit(True)).alias("kept"))


def _rows(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Components of all vectors in a row, and each one's length."""
    return vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)


def _unit(x: np.ndarray, sizes: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The vectors marked by ``own``, all of one length, scaled to length 1."""
    x = x[np.repeat(own, sizes)].reshape(int(own.sum()), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)
