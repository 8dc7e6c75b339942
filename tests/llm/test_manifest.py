"""The manifest against trees hashed one after another in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feedkeeper.llm.manifest import FANOUT, digest, folded, proof_digest, prove


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def written(*values) -> str:
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def grown(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree, and for each leaf what stands before and after its path on each level."""
    paths, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        parents, held = [], []
        for i in range(0, len(nodes), FANOUT):
            run = nodes[i : i + FANOUT]
            for k in range(len(run)):
                for leaf in below[i + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(hashed("".join(run)))
            held.append(sum(below[i : i + FANOUT], []))
        nodes, below = parents, held
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 3, "": 1, "é": 16}, {"big": 300, **{f"s{i:02}": 1 + i % 3 for i in range(20)}}])
def test_roots_and_proofs_equal_trees_hashed_in_python(spark, sizes):
    rows = [(i * 7 % 1009, source, f"text {source} {i}" if i % 5 else None) for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, source string, text string, tree string")
    leaf = digest(F.col("doc_id"), F.col("source"), F.col("text"))
    found = prove(docs.withColumn("leaf", leaf), "leaf", "source", "doc_id")
    assert found.columns == ["doc_id", "source", "text", "tree", "leaf", "subroot", "root", "path"]
    got = {(r.source, r.doc_id): r for r in found.withColumns({"proof": proof_digest(F.col("path")), "again": folded(F.col("leaf"), F.col("path"))}).collect()}
    assert len(got) == len(rows)

    groups = {s: sorted(r for r in rows if r[1] == s) if s is not None else sorted((r for r in rows if r[1] is None), key=lambda r: r[0]) for s in sizes}
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grown([hashed(written(*r)) for r in groups[s]]) for s in order}
    root, above = grown([trees[s][0] for s in order])
    for source, upper in zip(order, above):
        subroot, paths = trees[source]
        for row, path in zip(groups[source], paths):
            r = got[source, row[0]]
            assert (r.leaf, r.subroot, r.root, r.again) == (hashed(written(*row)), subroot, root, root)
            assert r.proof == hashed("".join(a + b for a, b in path + upper))


def test_repeated_and_odd_rows(spark, odd_docs, no_docs):
    def proven(docs):
        leaves = docs.withColumn("leaf", digest(*(docs[c] for c in docs.columns)))
        return prove(leaves, "leaf", "source", "doc_id")

    found = proven(odd_docs).select("root", folded(F.sha2("text", 256), F.col("path")).alias("wrong"), folded(F.col("leaf"), F.col("path")).alias("again")).collect()
    assert len(found) == odd_docs.count()
    assert len({r.root for r in found}) == 1
    assert all(r.again == r.root != r.wrong for r in found)
    assert proven(no_docs).collect() == []
