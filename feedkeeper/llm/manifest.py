"""Merkle manifest of a dataset: a digest for every row, group and the whole, with proofs for each row.

The rows of a group, in order, are the leaves of a tree in which every 16 neighbours (the last run
may hold fewer) are hashed into their parent; the roots of all groups, in order, are the leaves of
one more tree. On each level an equijoin of the nodes with themselves, shifted by the slots of a run,
brings the siblings to the node in slot zero, which emits the parent. A row is proven by the digests
beside its path to the root, without reading other rows.

Rows are numbered by a range partitioning, so a group of any size is spread over many tasks, and a
key of a join never holds more than one run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.session import materialize, new_job_folder

FANOUT = 16
PATH = "array<struct<before:string,after:string>>"
ROWS_PER_PARTITION_BITS = 33  # how monotonically_increasing_id splits a number into partition and row


def digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of the values: ``-`` for null, else UTF-8 byte count, ``:``, value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` gives with the digests beside its path."""
    return F.aggregate(path, leaf, lambda d, run: F.sha2(F.concat(run.before, d, run.after), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all digests beside a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run.before, run.after)), ""), 256)


def _numbered(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves (``tree, place, size, digest, row``) of ``rows`` (``key, rank, digest, row``), and the ``tree`` of each ``key``.

    Places follow ``rank``, then ``digest``; nulls come first. ``size`` is the number of leaves in the tree.
    """
    order = ["key", "rank", "digest"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = materialize(placed).withColumn("chunk", F.shiftright("at", ROWS_PER_PARTITION_BITS))
    # One row per chunk and key; a key has no more of them than there are chunks.
    parts = placed.groupBy("key", "chunk").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    every = Window.partitionBy("key")
    earlier = every.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("key").alias("of"),
        F.col("chunk").alias("of_chunk"),
        F.min("first").over(every).alias("tree"),
        F.sum("n").over(every).alias("size"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    )
    parts = materialize(parts)
    joined = placed.join(parts, (F.col("chunk") == F.col("of_chunk")) & F.col("key").eqNullSafe(F.col("of")))
    leaves = joined.select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "row")
    return leaves, parts.groupBy("tree").agg(F.min("of").alias("key"), F.max("size").alias("size"))


def _parents(nodes: DataFrame) -> DataFrame:
    """Parents of the nodes of unfinished trees, each with ``run``, the digests right below it.

    The first node of each run asks for the places from its own on, and emits the parent.
    """
    first = nodes.where((F.col("size") > 1) & (F.col("place") % FANOUT == 0))
    shift = F.explode(F.sequence(F.lit(0), F.lit(FANOUT - 1)))
    wanted = first.select("tree", "size", F.col("place").alias("first"), shift.alias("shift"))
    wanted = wanted.select("tree", "size", "first", (F.col("first") + F.col("shift")).alias("place"))
    met = wanted.join(nodes.select("tree", "place", "digest"), ["tree", "place"]).groupBy("tree", "size", "first")
    met = met.agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("run"))
    found = met.select("tree", (F.col("first") / FANOUT).cast("long").alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"), F.col("run.digest").alias("run"))
    return found.withColumn("digest", F.sha2(F.array_join("run", ""), 256))


def _levels(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """Nodes of each level, leaves first, up to the level where the largest tree has one node."""
    levels = [leaves]
    while largest > 1:
        levels.append(materialize(_parents(levels[-1])))
        largest = -(-largest // FANOUT)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``tree, root`` of every tree."""
    tops = [level.where("size = 1").select("tree", F.col("digest").alias("root")) for level in levels]
    found = tops[0]
    for more in tops[1:]:
        found = found.union(more)
    return found


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``row, digest, above`` of every leaf; ``above`` (``tree, above``) tells the path from each tree's root on."""
    place = F.col("place")
    slot, parent = (place % FANOUT).cast("int"), F.floor(place / FANOUT)
    # Digests left and right of a node in its run.
    before, after = F.slice("run", F.lit(1), slot), F.slice("run", slot + 2, F.lit(FANOUT))
    beside = F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")))
    higher = None
    for depth in reversed(range(len(levels))):
        kept = ["tree", "place", "digest", "row"] if depth == 0 else ["tree", "place", "run"]
        nodes = levels[depth]
        found = nodes.where("size = 1").join(above, "tree").select(*(nodes[c] for c in kept), "above")
        if higher is not None:
            upper = higher.select("tree", F.col("place").alias("parent"), "run", "above")
            low = nodes.where("size > 1").select(*(F.col(c).alias("below") if c == "run" else F.col(c) for c in kept), parent.alias("parent"))
            many = low.join(upper, ["tree", "parent"]).withColumn("above", F.col("above").withField("path", F.concat(beside, F.col("above.path"))))
            found = found.union(many.select(*(F.col("below").alias(c) if c == "run" else F.col(c) for c in kept), "above"))
        higher = found
    return higher.select("row", "digest", "above")


def prove(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot`` (digest of the row's group), ``root`` (of all rows) and ``path``, its proof.

    ``leaf`` is the column with each row's digest. Leaves of a ``group`` follow ``order``, groups follow
    their value; null comes first, and null is a group of its own. Rows that agree in group and order,
    repeated rows among them, follow their digest. Other columns are kept; columns that are named like
    the three new ones are replaced. An empty table gives an empty table.
    """
    spark = rows.sparkSession
    named = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    stored = os.path.join(new_job_folder(spark, "manifest"), "leaves")
    rows.select(
        F.struct(*(rows[c] for c in named)).alias("row"), rows[group].alias("key"), rows[order].alias("rank"), rows[leaf].alias("digest")
    ).write.parquet(stored)
    leaves, groups = _numbered(spark.read.parquet(stored))
    levels = _levels(leaves, groups.agg(F.max("size")).first()[0] or 0)

    subroots = _roots(levels).join(groups, "tree")
    top, one = _numbered(subroots.select(F.lit(0).alias("key"), F.col("key").alias("rank"), F.col("root").alias("digest"), F.col("tree").alias("row")))
    top_levels = _levels(top, one.agg(F.max("size")).first()[0] or 0)
    whole = _roots(top_levels).select("tree", F.struct("root", F.array().cast(PATH).alias("path")).alias("above"))
    above = _with_paths(top_levels, whole).select(
        F.col("row").alias("tree"), F.col("above").withField("subroot", F.col("digest")).alias("above")
    )
    proven = _with_paths(levels, materialize(above))
    return proven.select(*(F.col("row")[c].alias(c) for c in named), "above.subroot", "above.root", "above.path")
