"""Near-duplicate documents by the Jaccard similarity of their word shingles.

One hash function orders all shingles; the ``SKETCH`` least of a document are its sketch. Inverted
lists of retained values bring documents together, sketches of unions estimate their similarity,
and the full sets decide. These keep large groups of copies and common passages cheap
without leaving a pair out:

* documents with equal sets are one;
* similar documents share many retained values, so a document is listed only under its rarest ones:
  enough of them that two similar documents must meet (prefix filtering);
* documents are first compared with a few centres of their lists, for ``ROUNDS`` rounds;
* documents that seem alike form families. Those of a family that are still not connected to its
  main group are compared with the whole family, block against block, without listing pairs;
* pairs that share a list but neither a family nor a group are compared last, by their sketches,
  again block against block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType

from feedkeeper.llm.batches import list_array, map_texts, sorted_runs, texts_of
from feedkeeper.llm.components import connected_components
from feedkeeper.llm.shingles import mix, shingle_sets
from feedkeeper.session import materialize, new_job_folder

PERCENT = 75
SKETCH = 32
# Two sets of a similarity of 0.75 share at least 12 of 32 retained values, but for one pair in 500,000.
SHARED = 12
# Up to this size, both sets of a similar pair fit their sketches, and bounds are exact.
COMPLETE = SKETCH * PERCENT // 100
ROUNDS, CENTRES, BEST = 2, 8, 2
BLOCK, SKETCH_BLOCK = 512, 4096
SET = ["n_shingles", "set_a", "set_b"]


def sketches(texts: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_a, set_b, sketch``: set_a and set_b tell whole sets apart."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, firsts, seconds, least = [], [], [], []
        for s in shingle_sets(batch["text"].cast(pa.binary()).to_pylist()):
            sizes.append(len(s))
            firsts.append(np.add.reduce(s))
            seconds.append(np.add.reduce(mix(s)))
            least.append(s[:SKETCH])
        sketch = np.concatenate(least) if least else np.zeros(0, np.uint64)
        return pa.record_batch(
            [
                batch["doc_id"],
                batch["text_key"],
                pa.array(sizes, pa.int64()),
                pa.array(np.array(firsts, np.uint64).view(np.int64)),
                pa.array(np.array(seconds, np.uint64).view(np.int64)),
                list_array((sketch >> np.uint64(1)).view(np.int64), list(map(len, least))),
            ],
            ["doc_id", "text_key", *SET, "sketch"],
        )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_texts(texts, work, f"doc_id {kind}, text_key long, n_shingles long, set_a long, set_b long, sketch array<long>")


def rare_values(reps: DataFrame) -> DataFrame:
    """``id, n, common, value``: the retained values under which each of ``reps`` (``id, n, sketch``) is listed.

    A sketch's values are ordered by how many documents retain them. Two sketches that share at
    least ``shared`` values also share one of the first ``size - shared + 1``; values that only one
    document retains need no list. ``common``: how many of the document's values others retain too.
    """
    entries = reps.select("id", "n", F.explode("sketch").alias("value"))
    common = entries.groupBy("value").agg(F.count("*").alias("held_by")).where("held_by > 1")
    size = F.least("n", F.lit(SKETCH))
    shared = F.when(F.col("n") <= COMPLETE, F.ceil(F.col("n") * PERCENT / 100)).otherwise(F.least(F.lit(SHARED), F.ceil(F.col("n") * PERCENT / 100)))
    lists = (
        entries.join(common, "value")
        .groupBy("id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("held_by", "value"))).alias("values"))
        .where(F.size("values") >= shared)
    )
    alone = size - F.size("values")
    return lists.select("id", "n", F.size("values").alias("common"), F.explode(F.slice("values", F.lit(1), (size - shared + 1 - alone).cast("int"))).alias("x")).select(
        "id", "n", "common", F.col("x.value").alias("value")
    )


def alike_in_size(x, y):
    return F.least(x, y) * 100 >= F.greatest(x, y) * PERCENT


def estimated_alike(pairs: DataFrame, reps: DataFrame) -> DataFrame:
    """The pairs with enough values of the union's sketch in both, and that number (``both``)."""
    for side in ("a", "b"):
        pairs = pairs.join(reps.select(F.col("id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    counted = pairs.select("a", "b", both.alias("both"), F.size(union).alias("of"))
    return counted.where(F.col("both") >= F.least(F.lit(SHARED), F.ceil(F.col("of") * PERCENT / 100))).select("a", "b", "both")


def likeliest_centres(placed: DataFrame, reps: DataFrame, number: int) -> DataFrame:
    """Pairs ``a, b`` of each document in ``placed`` with the centres it seems most like.

    At first a list's centre is its document with the fewest values of its own, which edited copies
    are most like; then another one in each round, picked by a hash. A document looks at ``CENTRES``
    of those outside its group and is paired with the ``BEST``.
    """
    pick = F.xxhash64("id", "value", F.lit(number)) if number else F.struct("common", -F.col("id"))
    centres = placed.groupBy("value").agg(F.max(F.struct(pick.alias("pick"), "id", "n", "group")).alias("c"))
    seen = placed.join(centres, "value").where((F.col("group") != F.col("c.group")) & alike_in_size(F.col("n"), F.col("c.n")))
    few = seen.groupBy("id").agg(F.slice(F.array_sort(F.collect_set("c.id")), 1, CENTRES).alias("some"))
    pairs = few.select(F.col("id").alias("b"), F.explode("some").alias("a"))
    best = estimated_alike(pairs, reps).groupBy("b").agg(F.slice(F.sort_array(F.collect_list(F.struct("both", "a")), False), 1, BEST).alias("best"))
    return best.select("b", F.explode("best").alias("x")).select(F.col("x.a").alias("a"), "b")


@F.pandas_udf(BinaryType())
def full_set(text: pd.Series) -> pd.Series:
    return pd.Series([s.tobytes() for s in shingle_sets([t.encode() for t in text])], dtype=object)


@F.pandas_udf(BooleanType())
def similar(one: pd.Series, text: pd.Series) -> pd.Series:
    out = []
    for a, b in zip(one, shingle_sets([t.encode() for t in text])):
        a = np.frombuffer(a, np.uint64)
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(100 * both >= PERCENT * (len(a) + len(b) - both) and both > 0)
    return pd.Series(out, dtype=bool)


def blocks_of(members: DataFrame, key: str, part: str, block: int) -> DataFrame:
    """The main (largest) ``part`` of each ``key`` that has several, and how many blocks its rows and its outsiders need."""
    sizes = members.groupBy(key, part).agg(F.count("*").alias("size"))
    whole = sizes.groupBy(key).agg(F.max_by(part, F.struct("size", part)).alias("main"), F.sum("size").alias("all"), F.max("size").alias("most"))
    return whole.where("all > most").select(key, "main", F.ceil(F.col("all") / block).alias("blocks"), F.ceil((F.col("all") - F.col("most")) / block).alias("outside"))


def dealt_in_blocks(rows: DataFrame, key: str, part: str) -> DataFrame:
    """``rows`` (with the columns of ``blocks_of``), so that each outsider (``asks`` = 1) meets all rows of its ``key``.

    They meet in sorted runs of equal ``key, block, by``, one block of rows against one of outsiders.
    """
    own = lambda n: F.pmod(F.xxhash64("id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = [c for c in rows.columns if c not in ("blocks", "outside")]
    base = rows.select(*columns, F.lit(0).alias("asks"), own("blocks").alias("block"), every("outside").alias("by"))
    asking = rows.where(F.col(part) != F.col("main")).select(*columns, F.lit(1).alias("asks"), every("blocks").alias("block"), own("outside").alias("by"))
    return base.union(asking).repartition(key, "block", "by").sortWithinPartitions(key, "block", "by", "asks")


def family_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Similar pairs that connect groups of one family; ``members``: ``id, family, group``.

    Documents outside a family's main group are compared with all its documents. One pair is
    returned for each document and group that it is similar to.
    """
    open_ = members.join(blocks_of(members, "family", "group", BLOCK), "family")
    sets = open_.join(texts.withColumnRenamed("doc_id", "id"), "id").withColumn("set", full_set("text")).drop("text")
    together = dealt_in_blocks(sets, "family", "group")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sorted_runs(batches, ["family", "block", "by"]):
            asks, ids, group = (part[c].to_numpy() for c in ("asks", "id", "group"))
            sets = [np.frombuffer(x, np.uint64) for x in part["set"].to_pylist()]
            n = int((asks == 0).sum())
            if not 0 < n < len(sets):
                continue
            sizes = np.array(list(map(len, sets)))
            flat, starts = np.concatenate(sets[:n]), np.cumsum(sizes[:n]) - sizes[:n]
            a, b = [], []
            for i in range(n, len(sets)):
                at = np.minimum(np.searchsorted(sets[i], flat), sizes[i] - 1)
                both = np.add.reduceat(sets[i][at] == flat, starts, dtype=np.int64)
                alike = np.flatnonzero((100 * both >= PERCENT * (sizes[:n] + sizes[i] - both)) & (group[:n] != group[i]))
                alike = alike[np.unique(group[alike], return_index=True)[1]]
                a += [ids[i]] * len(alike)
                b += ids[alike].tolist()
            if a:
                yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return together.mapInArrow(compare, "a long, b long")


def alike_across_families(placed: DataFrame, reps: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that share a list, but neither family nor group, and whose sketches seem alike.

    ``placed``: ``id, n, value, group, family``. The sketches of a list are compared block against
    block; a pair is returned from the first list that it shares only.
    """
    open_ = placed.join(blocks_of(placed, "value", "family", SKETCH_BLOCK), "value")
    lists = placed.groupBy("id").agg(F.collect_list("value").alias("lists"))
    together = dealt_in_blocks(open_.join(reps.select("id", "sketch").join(lists, "id"), "id"), "value", "family")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sorted_runs(batches, ["value", "block", "by"]):
            asks, ids, n, group, family, main = (part[c].to_numpy() for c in ("asks", "id", "n", "group", "family", "main"))
            rows = int((asks == 0).sum())
            if not 0 < rows < len(ids):
                continue
            sizes = part["sketch"].value_lengths().to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            known, codes = np.unique(part["sketch"].flatten().to_numpy(), return_inverse=True)
            base, row = codes[: ends[rows - 1]], np.repeat(np.arange(rows), sizes[:rows])
            place = np.arange(len(base)) - (ends - sizes)[row]
            rank = np.full(len(known), -1, np.int8)  # of each value in the asking sketch
            a, b = [], []
            for i in range(rows, len(ids)):
                own = codes[ends[i] - sizes[i] : ends[i]]
                rank[own] = np.arange(len(own))
                at = rank[base]
                rank[own] = -1
                same = np.flatnonzero(at >= 0)
                both = np.bincount(row[same], minlength=rows)
                earlier = np.arange(len(same)) - (np.cumsum(both) - both)[row[same]]
                in_union = np.bincount(row[same[place[same] + at[same] - earlier < SKETCH]], minlength=rows)
                of = np.minimum(SKETCH, sizes[:rows] + len(own) - both)
                alike = (in_union >= np.minimum(SHARED, -(-of * PERCENT // 100))) & (np.minimum(n[:rows], n[i]) * 100 >= np.maximum(n[:rows], n[i]) * PERCENT)
                apart = (family[:rows] != family[i]) & (group[:rows] != group[i]) & ((family[:rows] == main[i]) | (ids[i] < ids[:rows]))
                found = np.flatnonzero(alike & apart)
                a += [i] * len(found)
                b += found.tolist()
            if a:
                value, lists = part["value"][0].as_py(), {i: set(part["lists"][i].as_py()) for i in {*a, *b}}
                first = [k for k, (i, j) in enumerate(zip(a, b)) if min(lists[i] & lists[j]) == value]
                yield pa.record_batch([pa.array(ids[np.array(x, np.int64)[first]], pa.int64()) for x in (a, b)], ["a", "b"])

    return together.mapInArrow(compare, "a long, b long")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a, b``) whose full sets are similar."""
    sets = pairs.join(texts.withColumnRenamed("doc_id", "a"), "a").select("a", "b", full_set("text").alias("set"))
    return sets.join(texts.withColumnRenamed("doc_id", "b"), "b").where(similar("set", "text")).select("a", "b")


def links_of_ids(every: DataFrame, same: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of the sets (``same``: their columns and ``id``) that stand under one ``doc_id`` in ``every``."""
    own = F.struct(*SET)
    several = every.groupBy("doc_id").agg(F.min(own).alias("first"), F.max(own).alias("last")).where("first != last")
    pairs = every.join(several, "doc_id").select("first", own.alias("set")).where("first != set").distinct()
    keys = same.select(own.alias("set"), "id")
    return pairs.join(keys.withColumnRenamed("id", "a"), "set").join(keys.select(F.col("set").alias("first"), F.col("id").alias("b")), "first").select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: groups of documents linked by a similarity of 0.75 or more.

    ``component_id`` is the least id of the group; the row with that id is ``kept``. A null text is
    read as empty; documents without words link with nothing. Rows that repeat an id share its
    group. Rows with a null id are never linked and are kept, with a null component. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    texts = texts_of(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    every = materialize(sketches(texts))
    worded = every.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Each distinct set is compared once, under an id of its own: a doc_id may stand on several texts.
    same = worded.groupBy(*SET).agg(F.min(F.struct("doc_id", "text_key")).alias("least"), F.any_value("sketch").alias("sketch"))
    same = materialize(same.select(*SET, "least.*", "sketch", F.monotonically_increasing_id().alias("id")))
    reps = same.select("id", F.col("n_shingles").alias("n"), "sketch")
    listed = materialize(rare_values(reps))

    folder = new_job_folder(spark, "near-duplicates")
    wanted = same.join(listed, "id", "left_semi").select("doc_id", "text_key", "id")
    read = texts.join(wanted, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])
    read.select(F.col("id").alias("doc_id"), "text").write.parquet(folder)
    likely = spark.read.parquet(folder)

    documents = listed.select("id").distinct()
    placed, links, close = listed.withColumn("group", F.col("id")), None, None
    for number in range(ROUNDS):
        seem = materialize(likeliest_centres(placed, reps, number))
        new = verified(seem.select("a", "b"), likely)
        close = seem if close is None else close.union(seem)
        links = materialize(new if links is None else links.union(new))
        groups = connected_components(links)
        placed = materialize(listed.join(groups, "id", "left").select(listed["*"], F.coalesce("component", "id").alias("group")))

    families = connected_components(close).withColumnRenamed("component", "family")
    members = materialize(documents.join(families, "id").join(groups, "id", "left").select("id", "family", F.coalesce("component", "id").alias("group")))
    links = materialize(links.union(family_links(members, likely)))
    groups = connected_components(links)
    placed = listed.join(groups, "id", "left").join(families, "id", "left")
    placed = materialize(placed.select("id", "n", "value", F.coalesce("component", "id").alias("group"), F.coalesce("family", "id").alias("family")))

    more = verified(materialize(alike_across_families(placed, reps)), likely)
    groups = materialize(connected_components(links.union(more).union(links_of_ids(worded, same))))

    least = groups.join(same.select("id", "doc_id"), "id").groupBy("component").agg(F.min("doc_id").alias("least"))
    named = groups.join(least, "component").select("id", "least")
    of_set = same.join(named, "id", "left").select(*SET, F.coalesce("least", "doc_id").alias("component"))
    found = worded.join(of_set, SET)
    alone = every.where("n_shingles = 0 OR doc_id IS NULL").withColumn("component", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", F.col("component").alias("component_id"), F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept")]
    return found.select(columns).union(alone.select(columns))
