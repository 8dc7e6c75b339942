"""Finds secrets in texts through a ledger of the contents that were scanned before.

A text is addressed by its SHA-256. The ledger holds, for every content and every version of every
rule that has scanned it, what was found. Each call scans only contents and rule versions that the
ledger lacks, appends them, and joins the findings back to every path that holds the content, so
copies and old versions of a file cost nothing more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.llm.batches import map_texts, texts_of


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts when its group ``group`` has ``at_least`` characters.

    ``needs``: a text without any of these strings, of which each match holds one, isn't searched.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    at_least: int = 1
    needs: tuple[str, ...] = ("",)


RULES = (
    Rule(
        "assign",
        1,
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        at_least=6,
        needs=("=", ":"),
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", at_least=20, needs=("AKIA",)),
    Rule("hex", 1, r"[0-9a-f]{24,}", at_least=24),
)

FOUND = "array<struct<kind:string,start:int,end:int>>"


def find(text: str, rules: tuple[Rule, ...]) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of each rule's matches, leftmost first."""
    for rule in rules:
        if any(s in text for s in rule.needs):
            for m in re.finditer(rule.pattern, text):
                if m.end(rule.group) - m.start(rule.group) >= rule.at_least:
                    yield rule.kind, m.start(), m.end()


class BlobLedger:
    """Findings by content and rule version, as Parquet under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self) -> DataFrame:
        """``sha256, rule, found``: one row for each content and rule version scanned."""
        schema = f"sha256 string, rule string, found {FOUND}"
        try:
            return self.spark.read.schema(schema).parquet(self.folder)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def scan(self, contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> None:
        """Scan the ``text`` of contents (``sha256, place, text``) by the rule versions that have not seen them.

        One of the places that hold a content lends its text.
        """
        by_name = {f"{r.kind}:{r.version}": r for r in rules}
        first = contents.groupBy("sha256").agg(F.min("place").alias("place"))
        seen = self.read().where(F.col("rule").isin(list(by_name))).groupBy("sha256").agg(F.collect_set("rule").alias("seen"))
        unseen = first.join(seen, "sha256", "left").withColumn(
            "rules", F.array_except(F.array(*map(F.lit, by_name)), F.coalesce("seen", F.array().cast("array<string>")))
        )
        due = unseen.where(F.size("rules") > 0).select("place", "sha256", "rules")
        texts = contents.select("place", "text").join(due, "place")

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for sha, text, names in zip(*(batch[c].to_pylist() for c in ("sha256", "text", "rules"))):
                for name in names:
                    spans = [dict(zip(("kind", "start", "end"), x)) for x in find(text, (by_name[name],))]
                    rows.append({"sha256": sha, "rule": name, "found": spans})
            span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            return pa.RecordBatch.from_pylist(rows, pa.schema([("sha256", pa.string()), ("rule", pa.string()), ("found", pa.list_(span))]))

        map_texts(texts, work, f"sha256 string, rule string, found {FOUND}").write.mode("append").parquet(self.folder)


def scan_secrets(
    docs: DataFrame, ledger_folder: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``sha256`` and ``found`` (spans by start, then by the order of ``rules``), one row per row of ``docs``.

    A null text is read as empty and has no findings. Rows with the same id, or with none, are kept
    apart by their content; other columns are ignored.
    """
    spark = docs.sparkSession
    contents = texts_of(docs, id_col, text_col).withColumn("sha256", F.sha2("text", 256))
    # Rows of one id and content are one place.
    places = contents.withColumn("place", F.struct("doc_id", "sha256"))
    ledger = BlobLedger(spark, ledger_folder)
    ledger.scan(places, rules)
    order = F.array(*(F.lit(r.kind) for r in rules))
    names = [f"{r.kind}:{r.version}" for r in rules]
    hits = (
        ledger.read()
        .where(F.col("rule").isin(names) & (F.size("found") > 0))
        .groupBy("sha256")
        .agg(F.flatten(F.collect_set("found")).alias("found"))
    )
    by_place = F.transform("found", lambda x: F.struct(x.start.alias("start"), F.array_position(order, x.kind).alias("k"), x.end.alias("end"), x.kind.alias("kind")))
    spans = F.transform(F.array_sort(by_place), lambda x: F.struct(x.kind.alias("kind"), x.start.alias("start"), x.end.alias("end")))
    none = F.array().cast(FOUND)
    return contents.drop("text").join(hits, "sha256", "left").select("doc_id", "sha256", F.coalesce(spans, none).alias("found"))


def redact_secrets(docs: DataFrame, ledger_folder: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with each secret in ``text_col`` replaced by its kind in brackets; overlapping ones by the first's.

    All other columns and rows are kept as they are.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(docs["*"]).alias("row"), docs[text_col].alias("text")).withColumn("sha256", F.sha2("text", 256))
    contents = rows.select("sha256", "text").withColumn("doc_id", F.col("sha256"))
    found = scan_secrets(contents, ledger_folder, rules).where(F.size("found") > 0).select("sha256", "found").dropDuplicates(["sha256"])

    @F.pandas_udf("string")
    def redact(text: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for t, these in zip(text, spans):
            parts, at = [], 0
            for s in [] if these is None else these:
                if s["start"] >= at:
                    parts += [t[at : s["start"]], f"[{s['kind']}]"]
                at = max(at, s["end"])
            out.append("".join([*parts, t[at:]]) if parts else t)
        return pd.Series(out, dtype=object)

    marked = rows.join(found, "sha256", "left").withColumn("text", F.when(F.col("found").isNull(), F.col("text")).otherwise(redact("text", "found")))
    return marked.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
