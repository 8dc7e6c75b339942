"""Near duplicates, repeated strings, near vectors and fingerprints against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from feedkeeper.llm import repeats
from feedkeeper.llm.components import connected_components
from feedkeeper.llm.near_duplicates import near_duplicates
from feedkeeper.llm.near_vectors import near_vectors
from feedkeeper.llm.order_fingerprints import add_fingerprints, likeness
from feedkeeper.llm.repeats import remove_repeats
from tests.llm.conftest import prose


def groups(ids, linked):
    """Least id reachable from each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def word_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_are_those_of_all_pairs(spark, odd_docs, no_docs):
    rng = np.random.default_rng(0)
    base = prose(9, 150).split(" ")
    edited = []
    for i in range(300):  # a group whose members range from almost equal to barely alike
        words = list(base)
        for k in rng.integers(0, len(words), rng.integers(0, 14)):
            words[k] = f"w{i}x{k}"
        edited.append((1000 + i, " ".join(words)))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(edited, "doc_id long, text string"))
    sets = {d.doc_id: word_set(d.text) for d in docs.collect() if d.doc_id is not None}
    alike = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = groups(sets, alike)
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)
    assert near_duplicates(no_docs).collect() == []


def test_all_texts_of_an_id_are_compared(spark):
    one, other, third = (prose(seed, 80) for seed in (21, 22, 23))
    rows = [(1, one), (1, other), (1, third), (2, one + " more"), (3, other + " more"), (4, third + " more"), (5, prose(24, 80))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (1, 1), (2, 1), (3, 1), (4, 1), (5, 5)]


def test_each_byte_of_a_repeated_string_goes(odd_docs, no_docs):
    rows = [(d.doc_id, (d.text or "").encode()) for d in odd_docs.collect()]
    times = Counter(t[i : i + 200] for _, t in rows for i in range(len(t) - 199))
    want = {}
    for doc_id, t in rows:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if times[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        want[doc_id] = (len(t), bytes(np.frombuffer(t, np.uint8)[~gone]))
    found = remove_repeats(odd_docs).collect()
    assert len(found) == len(rows)
    assert all((r.n_bytes, bytes(r.kept)) == want[r.doc_id] for r in found)
    assert any(r.removed for r in found)
    assert remove_repeats(no_docs).collect() == []


def test_edges_of_repeated_passages_are_compared_together(spark, tmp_path, monkeypatch):
    """A passage in many different surroundings, made up for the test."""
    passage = prose(50, 60)
    docs = spark.createDataFrame([(i, prose(100 + i, 40) + passage + prose(900 + i, 40)) for i in range(300)], "doc_id long, text string")
    found = {}
    for most in (repeats.TOGETHER_MOST, 2):
        folder = tmp_path / str(most)
        monkeypatch.setattr(repeats, "new_job_folder", lambda spark, name: str(folder))
        monkeypatch.setattr(repeats, "TOGETHER_MOST", most)
        found[most] = sorted((r.doc_id, bytes(r.kept)) for r in remove_repeats(docs).collect())
        assert all(passage.encode() not in kept for _, kept in found[most])
        # Strings are stored one by one only for anchors with too many surroundings to compare together.
        assert (spark.read.parquet(str(folder / "strings")).count() > 0) == (most == 2)
    assert len({str(rows) for rows in found.values()}) == 1


def test_near_vectors_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 32))
    rows = [(i, (centres[i % 20] + rng.normal(size=32) * 0.15).tolist(), i % 2) for i in range(900)]
    rows += [(900, rows[0][1], 0), (901, None, 1), (902, [0.0] * 32, 1), (903, [float("nan")] * 32, 1), (904, rows[0][1], None), (905, [1.0, None], 1), (906, [3.0], 1), (907, [6.0], 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, id string, bucket int")
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    labels = {i: label for i, _, label in rows}
    alike = [(a, b) for a in usable for b in usable if a < b and labels[a] == labels[b] and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.98]
    degree, want = Counter(x for pair in alike for x in pair), groups([r[0] for r in rows], alike)
    found = near_vectors(table).collect()
    assert len(found) == len(rows) and len(alike) > 100
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (degree[i], want[i]) for i in labels}
    assert near_vectors(table.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(links).where("component != 0").count() == 0


def test_fingerprints_follow_order_and_edits(spark, odd_docs):
    text = prose(5, 400)
    half = len(text) // 2
    rows = [(text, text), (text, text[:half] + prose(6, 200)), (text, text[half:] + text[:half]), (text, prose(7, 400)), ("", ""), ("", "a"), (None, "a")]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, x string, y string")
    found = add_fingerprints(table, {"x": "a", "y": "b"}).withColumn("likeness", likeness(F.col("a"), F.col("b"))).orderBy("i")
    same, edited, moved, other, empty, one_empty, none = (r.likeness for r in found.collect())
    assert same == empty == 1 and 1 > moved > edited > other and one_empty == 0 and none is None
    assert add_fingerprints(odd_docs, {"text": "print"}).groupBy("doc_id").agg(F.countDistinct("print").alias("n")).where("n > 1").count() == 0
