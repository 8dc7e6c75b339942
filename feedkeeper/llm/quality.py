"""A quality classifier that can be read: a generalised additive model with pairwise interactions.

Every text is described by a few measures of its characters, words and lines. Each measure is cut
into bins, and the model is one table of scores per measure, and per pair of the measures that
interact most. The tables are learned by boosting: round after round, each in turn takes a small
step along a shallow tree fitted to what the others leave unexplained. Scoring adds up table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.batches import map_texts, texts_of
from feedkeeper.llm.shingles import IS_SPACE, TOGETHER, word_hashes

MEASURES = ("length", "upper", "symbols", "digits", "other_bytes", "word_length", "new_words", "new_lines", "line_length", "ends")
# Classes of bytes: 1 upper case, 2 symbols seldom met in prose, 3 digits, 4 beyond ASCII, 5 sentence ends.
BYTE_CLASS = np.array(
    [1 if 65 <= c < 91 else 3 if 48 <= c < 58 else 4 if c > 127 else 5 if chr(c) in ".!?" else 2 if 32 < c < 127 and not chr(c).isalpha() and chr(c) not in ",;:'\"()-" else 0 for c in range(256)],
    np.uint8,
)


def measures(texts: list[bytes]) -> np.ndarray:
    """One row of ``MEASURES`` for each text."""
    out, some, held = [], [], 0
    for t in texts:
        if some and held + len(t) > TOGETHER:
            out.append(_measures(some))
            some, held = [], 0
        some.append(t)
        held += len(t) + 1
    return np.concatenate([*out, _measures(some)]) if some else np.zeros((0, len(MEASURES)))


def _measures(texts: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes
    kinds = BYTE_CLASS[data]
    counts = [np.add.reduceat(kinds == k, starts) for k in range(1, 6)]
    words, places = word_hashes(data)
    bounds = np.searchsorted(places, np.append(starts, len(data)))
    n_words = np.diff(bounds)
    letters = np.add.reduceat(~IS_SPACE[data], starts)
    new_words = [len(set(words[a:b].tolist())) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
    lines = [t.split(b"\n") for t in texts]
    n_lines = np.array(list(map(len, lines)))
    new_lines = np.array([len(set(x)) for x in lines])
    upper, symbols, digits, other, ends = counts
    bytes_, some_words = np.maximum(sizes, 1), np.maximum(n_words, 1)
    return np.column_stack(
        [np.log1p(sizes), upper / bytes_, symbols / bytes_, digits / bytes_, other / bytes_, letters / some_words, new_words / some_words**0.8, new_lines / n_lines, np.log1p(sizes / n_lines), ends / some_words]
    )


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and one column for each of ``MEASURES``; a null text is read as empty."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = measures(batch["text"].cast(pa.binary()).to_pylist())
        return pa.record_batch([batch["doc_id"], *(pa.array(np.ascontiguousarray(c)) for c in found.T)], ["doc_id", *MEASURES])

    texts = texts_of(docs, id_col, text_col)
    return map_texts(texts, work, ", ".join([f"doc_id {texts.schema['doc_id'].dataType.simpleString()}", *(f"{m} double" for m in MEASURES)]))


@dataclass
class AdditiveModel:
    """Tables of log-odds by bin. ``cuts``: each measure's bin bounds; ``coarse``: those for pairs."""

    cuts: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        total = np.full(len(x), self.base)
        for j, (cuts, table) in enumerate(zip(self.cuts, self.tables)):
            total += table[np.searchsorted(cuts, x[:, j])]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i]), np.searchsorted(self.coarse[j], x[:, j])]
        return 1 / (1 + np.exp(-total))


def _cuts(x: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1]))


def _step(bins: np.ndarray, n: int, residual: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Score of each bin in a tree of a few leaves over ordered bins, by Newton steps."""
    g, h = np.bincount(bins, residual, n), np.bincount(bins, weight, n)
    out, parts = np.zeros(n), [(0, n)]
    value = lambda a, b: g[a:b].sum() / (h[a:b].sum() + 1)
    while len(parts) < leaves:
        best = (1e-9, None, None)
        for a, b in parts:
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            if len(left_g):
                all_g, all_h = g[a:b].sum(), h[a:b].sum()
                gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
                k = int(np.argmax(gain))
                best = max(best, (float(gain[k]), (a, b), a + k + 1), key=lambda t: t[0])
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    for a, b in parts:
        out[a:b] = value(a, b)
    return out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 300, rate: float = 0.1, bins: int = 64, pair_bins: int = 8, n_pairs: int = 5) -> AdditiveModel:
    """Learn the tables from measures ``x`` and labels ``y`` (0 or 1). Without rows, every score is 0.5."""
    p = (y.sum() + 0.5) / (len(y) + 1)
    width = x.shape[1]
    cuts = [_cuts(c, bins) if len(x) else np.zeros(0) for c in x.T]
    coarse = [_cuts(c, pair_bins) if len(x) else np.zeros(0) for c in x.T]
    model = AdditiveModel(cuts, coarse, float(np.log(p / (1 - p))), [np.zeros(len(c) + 1) for c in cuts])
    if not 0 < y.sum() < len(y):
        return model
    fine = [np.searchsorted(c, v) for c, v in zip(cuts, x.T)]
    total = np.full(len(x), model.base)

    def left() -> tuple[np.ndarray, np.ndarray]:
        now = 1 / (1 + np.exp(-total))
        return y - now, now * (1 - now)

    for _ in range(rounds):
        for j in range(width):
            step = rate * _step(fine[j], len(cuts[j]) + 1, *left())
            model.tables[j] += step
            total += step[fine[j]]
    rough = [np.searchsorted(c, v) for c, v in zip(coarse, x.T)]
    cells = {(i, j): rough[i] * (len(coarse[j]) + 1) + rough[j] for i, j in combinations(range(width), 2)}
    shape = {(i, j): (len(coarse[i]) + 1, len(coarse[j]) + 1) for i, j in cells}
    residual, weight = left()
    gain = {k: float((np.bincount(c, residual) ** 2 / (np.bincount(c, weight) + 1)).sum()) for k, c in cells.items()}
    chosen = sorted(gain, key=gain.get, reverse=True)[:n_pairs]
    model.pairs = {k: np.zeros(shape[k]) for k in chosen}
    for _ in range(rounds // 4):
        for k in chosen:
            residual, weight = left()
            n = int(np.prod(shape[k]))
            g, h = np.bincount(cells[k], residual, n), np.bincount(cells[k], weight, n)
            step = rate * g / (h + 1)
            model.pairs[k] += step.reshape(shape[k])
            total += step[cells[k]]
    return model


def fit_on(measured: DataFrame, labels: DataFrame, label_col: str, max_rows: int = 20_000) -> AdditiveModel:
    """Learn from up to ``max_rows`` labelled rows, picked by a hash of their id; only their measures reach the driver.

    ``labels``: ``doc_id`` and ``label_col``; rows without a label are left out.
    """
    known = labels.select("doc_id", F.col(label_col).alias("label")).where("label IS NOT NULL").dropDuplicates(["doc_id"])
    rows = measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select(*MEASURES, "label").toPandas()
    return fit(rows[list(MEASURES)].to_numpy(float), rows["label"].to_numpy(float))


def add_scores(measured: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``measured``."""

    @F.pandas_udf("double")
    def score(x: pd.DataFrame) -> pd.Series:
        return pd.Series(model.score(x.to_numpy(float)))

    return measured.select("doc_id", score(F.struct(*MEASURES)).alias("score"))
