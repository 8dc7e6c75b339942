"""Hard negatives for contrastive training, by exact integer scores from packed products.

Components become integers. A bias makes them non-negative, and the components of several candidates
are put into separate fields of one wide integer (Kronecker substitution), so one multiplication per
anchor component serves all of them; the sums, read from the fields, are exact scores.

Anchors meet all vectors in blocks: each block of anchors with each block of vectors, of which only
the few best leave a task. The first pass finds an anchor's positives, the second its negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.session import materialize

VECTORS_A_BLOCK = 8192
ANCHORS_A_BLOCK = 2048
ANCHORS_AT_ONCE = 128
EXACT_BITS = 53  # integers up to this size are exact in a double
LARGEST = 1 << 23  # scores of vectors with up to 2^14 components below this fit 64 bits
NO_SCORE = np.iinfo(np.int64).min


def packed_scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of all integer rows of ``anchors`` and ``vectors``, exact."""
    width = anchors.shape[1]
    bias = int(max(np.abs(anchors).max(initial=0), np.abs(vectors).max(initial=0)))
    a, v = anchors + bias, vectors + bias
    bits = max(1, (4 * bias * bias * width).bit_length())
    fields = max(2, EXACT_BITS // bits)
    kind = float if fields * bits <= EXACT_BITS else object
    padded = np.zeros((-(-len(v) // fields) * fields, width), np.int64)
    padded[: len(v)] = v
    each = padded.reshape(-1, fields, width).astype(kind)
    packed = sum(each[:, k] * (1 << (bits * k)) for k in range(fields))
    product = a.astype(kind) @ packed.T
    if kind is float:
        product = product.astype(np.int64)
    mask = (1 << bits) - 1
    sums = np.stack([((product >> (bits * k)) & mask).astype(np.int64) for k in range(fields)], axis=2).reshape(len(a), -1)
    return sums[:, : len(v)] - bias * a.sum(axis=1)[:, None] - bias * v.sum(axis=1) + width * bias * bias


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of the given lists, filled up with zeros."""
    lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _ranked(vectors: pa.Table, anchors: pa.Table, same: bool):
    """Per anchor: its row, and ids and scores of the vectors with the same or another label, best first."""
    vectors = vectors.sort_by("id")
    width = max(max(t["size"].to_numpy().max(initial=0) for t in (vectors, anchors)), 1)
    v, a = _matrix(vectors["v"], width), _matrix(anchors["v"], width)
    ids, labels = vectors["id"].to_numpy(), vectors["label"].to_numpy()
    own, wanted = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    for start in range(0, len(a), ANCHORS_AT_ONCE):
        part = slice(start, start + ANCHORS_AT_ONCE)
        scores = packed_scores(a[part], v)
        fits = (labels == wanted[part, None]) == same
        if same:
            fits &= ids != own[part, None]
        scores[~fits] = NO_SCORE
        order = np.argsort(-1 - scores, axis=1, kind="stable")  # -1 - x turns the order round without an overflow
        for row, (best, found, n) in enumerate(zip(order, scores, fits.sum(axis=1)), start):
            yield row, ids[best[:n]], found[best[:n]]


def _blocks(rows: DataFrame, anchors: DataFrame, work, schema: str) -> DataFrame:
    """``work`` on each block of ``rows`` with each block of ``anchors``."""
    n_rows, n_anchors = rows.count(), anchors.count()
    parts, shares = 1 + n_rows // VECTORS_A_BLOCK, 1 + n_anchors // ANCHORS_A_BLOCK

    def dealt(df: DataFrame, mine: str, n: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.withColumn(mine, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(other, every)

    left = dealt(rows, "part", parts, "share", shares).groupBy("part", "share")
    right = dealt(anchors, "share", shares, "part", parts).groupBy("part", "share")
    return left.cogroup(right).applyInArrow(work, schema)


def _first(df: DataFrame, keys: list[str], score: str, tie: str, n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its best vectors of the same label, the best of other labels that score less.

    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. A score is the
    inner product of the components ``floor(scale * x)``; among equal scores the smaller id comes first. A
    negative's score must lie within ``window`` percent of the positive's, which keeps out unlabelled
    matches above and easy ones below.

    Rows take no part whose id, label, vector or any component is null, or that have a component that is not
    finite or so large that a score might not fit 64 bits. A shorter vector is filled up with zeros. Rows
    with the same id count as one, that with the least label and vector. Other columns are ignored. An
    empty table gives no rows. ``is_anchor`` may use any column of ``vectors``.
    """
    low, high = window
    scaled = F.transform(vectors[vector_col], lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vectors[vector_col], lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / scale))
    rows = vectors.where(vectors[id_col].isNotNull() & vectors[label_col].isNotNull() & usable).select(
        vectors[id_col].cast("long").alias("id"), F.struct(vectors[label_col].alias("label"), scaled.alias("v"), is_anchor.alias("anchor")).alias("row")
    )
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", F.xxhash64("row.label").alias("label"), "row.v", "row.anchor")
    rows = materialize(rows.withColumn("size", F.size("v")))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def near(found: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        own = asking["id"].to_pylist()
        for row, ids, scores in _ranked(found, asking, same=True):
            out += [(own[row], *x) for x in zip(ids[:positives].tolist(), scores[:positives].tolist())]
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    def below(found: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        own, wanted = asking["id"].to_pylist(), asking["positives"].to_pylist()
        for row, ids, scores in _ranked(found, asking, same=False):
            for p in wanted[row]:
                # The scores s with low * p <= 100 * s <= high * p.
                most, least = high * p["score"] // 100, -(-low * p["score"] // 100)
                start, end = np.searchsorted(-scores, [-most, -least + 1])
                chosen = slice(start, min(end, start + negatives))
                out += [(own[row], p["id"], p["score"], *x) for x in zip(ids[chosen].tolist(), scores[chosen].tolist())]
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    pairs = _blocks(rows, anchors, near, "anchor_id long, positive_id long, positive_score long")
    best = _first(pairs, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id"))
    best = best.agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    asking = materialize(anchors.join(best, "id"))
    found = _blocks(rows, asking, below, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)
