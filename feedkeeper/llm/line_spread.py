"""Removes lines that many sites repeat: licence notes, banners, navigation, boilerplate passages.

The sites of each distinct line are counted by HyperLogLog sketches, which merge by aggregation and
stay small for a line on every page. Only lines whose estimate lies near the threshold are counted
exactly. Lines are counted and cut by DataFrame expressions.

Lines of a text that was copied to many sites are widespread too. Copies are told from pages full of
boilerplate by grouping the texts that would lose most of their lines into near duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.near_duplicates import near_duplicates
from feedkeeper.session import materialize, new_job_folder

SKETCH_BITS = 12  # 4,096 registers: a standard error of 1.6 %
NEAR = 0.1


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line``: the hashes in ``lines`` (``line, site``) that stand on at least ``min_sites`` distinct sites."""
    estimate = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites")).where(F.col("sites") >= min_sites * (1 - NEAR))
    near = F.col("sites") <= min_sites * (1 + NEAR)
    exact = lines.join(estimate.where(near).select("line"), "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("sites"))
    return estimate.where(~near).select("line").union(exact.where(F.col("sites") >= min_sites).select("line"))


def _side(df: DataFrame, name: str, *columns: str) -> DataFrame:
    return df.select(F.col("text_key").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))


def having_partner(asking: DataFrame, pool: DataFrame, verified: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``a``: the texts of ``asking`` for which ``verified`` keeps a pair ``a, b`` with a text of ``pool``.

    Both give ``text_key`` and ``shared``, values of which a text and its partner have at least one in
    common. First each text meets only the texts with the least and the greatest key that hold a value,
    which settles most members of large groups. The others then meet all that hold one.
    """
    asks = asking.select(F.col("text_key").alias("a"), F.explode("shared").alias("value"))
    holds = pool.select(F.col("text_key").alias("b"), F.explode("shared").alias("value"))
    ends = holds.groupBy("value").agg(F.array(F.min("b"), F.max("b")).alias("ends")).select("value", F.explode("ends").alias("b"))
    found = []
    for members in (ends, holds):
        pairs = asks.join(members, "value").where("a != b").select("a", "b").distinct()
        found.append(materialize(verified(pairs).select("a").distinct()))
        asks = asks.join(found[0], "a", "left_anti")
    return found[0].union(found[1])


def with_rarest(texts: DataFrame, pool: DataFrame) -> DataFrame:
    """Add ``shared``: the one of a text's dropped lines that the fewest texts of ``pool`` have."""
    held = texts.select("text_key", F.explode("dropped").alias("value"))
    times = pool.select(F.explode("dropped").alias("value")).groupBy("value").agg(F.count("*").alias("n"))
    rarest = held.join(times, "value").groupBy("text_key").agg(F.array(F.min_by("value", "n")).alias("shared"))
    return texts.join(rarest, "text_key")


def near_copies(heavy: DataFrame) -> DataFrame:
    """``text_key``: texts with more than half of their lines in other near duplicates of theirs."""
    groups = near_duplicates(heavy.select("text_key", "text"), id_col="text_key").select(F.col("doc_id").alias("text_key"), "component_id")
    lines = heavy.join(groups, "text_key").select("text_key", "component_id", "n_lines", F.explode("dropped").alias("line"))
    common = lines.groupBy("component_id", "line").agg(F.count("*").alias("texts")).where("texts > 1")
    counted = lines.join(common, ["component_id", "line"]).groupBy("text_key", "n_lines").agg(F.count("*").alias("n"))
    return counted.where("2 * n > n_lines").select("text_key")


def copied_texts(heavy: DataFrame, dropped: DataFrame) -> DataFrame:
    """``text_key``: the texts in ``heavy`` that are copies.

    ``heavy``: ``text_key, text, dropped, n_lines, rest, docs``, with ``rest`` the number of lines that would
    be left and ``docs`` the number of documents with the text. ``dropped``: ``text_key, dropped`` of all texts.
    """
    emptied = heavy.where("rest = 0").drop("text")

    def held_whole(pairs: DataFrame) -> DataFrame:
        both = pairs.join(_side(emptied, "a", "dropped"), "a").join(_side(dropped, "b", "dropped"), "b")
        return both.where(F.size(F.array_except("dropped_a", "dropped_b")) == 0)

    near = materialize(near_copies(heavy))
    alone = materialize(emptied.where("docs = 1").join(near, "text_key", "left_anti"))
    within = having_partner(with_rarest(alone, dropped), dropped.withColumn("shared", F.col("dropped")), held_whole)
    return emptied.where("docs > 1").select("text_key").union(near).union(within).distinct()


def remove_widespread_lines(
    docs: DataFrame, min_sites: int = 10, max_share: float = 0.5, site_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the lines found on ``min_sites`` or more sites, and with the number removed in ``removed_lines``.

    Lines are compared without the spaces around them; blank lines are never removed. A copy that
    would lose more than ``max_share`` of its characters is left whole for near-duplicate removal,
    or all copies of a text would lose it. A copy shares most of its lines with another such text
    and is a near duplicate of it; or all its lines are widespread and stand together in another
    document. A null text stays null; a null site counts as none; repeated rows and all other
    columns are kept, but for an earlier ``removed_lines``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(docs["*"]).alias("row"), docs[text_col].alias("text"), docs[site_col].cast("string").alias("site"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    folder = new_job_folder(spark, "lines")
    split = rows.select("text_key", "site", F.posexplode(F.split("text", "\n")).alias("number", "line")).where(F.trim("line") != "")
    split.select("text_key", "site", "number", line_hash(F.col("line")).alias("line")).write.parquet(folder)
    lines = spark.read.parquet(folder)

    # Equal texts lose the same lines, so these are looked up once for each text.
    dropped = lines.select("text_key", "line", "number").join(widespread_lines(lines, min_sites), "line").groupBy("text_key")
    dropped = materialize(dropped.agg(F.collect_set("line").alias("dropped"), F.sort_array(F.collect_set("number")).alias("numbers")))
    every = F.split("text", "\n")
    # What stands between the dropped lines, so that the work follows the number of lines.
    edges = F.concat(F.array(F.lit(-1)), "numbers", F.array(F.size(every)))
    between = lambda x: F.transform(F.sequence(F.lit(1), F.size(x.edges) - 1), lambda i: F.slice(x.lines, x.edges[i - 1] + 2, x.edges[i] - x.edges[i - 1] - 1))
    kept = F.flatten(F.transform(F.array(F.struct(every.alias("lines"), edges.alias("edges"))), between)[0])
    shorter = F.array_join(kept, "\n")

    filled = lambda x: F.size(F.filter(x, lambda line: F.trim(line) != ""))
    heavy = rows.select("text_key", "text").join(dropped, "text_key").where(F.char_length(shorter) < (1 - max_share) * F.char_length("text"))
    heavy = heavy.groupBy("text_key").agg(F.any_value("text").alias("text"), F.any_value("dropped").alias("dropped"), F.any_value("numbers").alias("numbers"), F.count("*").alias("docs"))
    heavy = materialize(heavy.select("text_key", "text", "dropped", "docs", filled(every).alias("n_lines"), filled(kept).alias("rest")))
    dropped = dropped.join(copied_texts(heavy, dropped), "text_key", "left_anti")

    cleaned = F.when(F.col("dropped").isNotNull(), F.struct(shorter.alias("text"), (F.size(every) - F.size(kept)).alias("n")))
    found = rows.join(dropped, "text_key", "left").withColumn("cleaned", cleaned)
    names = [c for c in docs.columns if c != "removed_lines"]
    text = F.coalesce("cleaned.text", "text").alias(text_col)
    return found.select(*(text if c == text_col else F.col("row")[c].alias(c) for c in names), F.coalesce("cleaned.n", F.lit(0)).alias("removed_lines"))
