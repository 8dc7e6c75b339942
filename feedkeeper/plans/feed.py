"""The order feed as seen at one clock: classified submissions, quarantine, history, events.

Every output here is a lazy DataFrame over the stored tables, so a report that needs only a
few columns reads only those from Parquet, and Catalyst plans each report as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper import constants as C
from feedkeeper.functions.rules import clock
from feedkeeper.operators import history as H
from feedkeeper.operators import submissions as S
from feedkeeper.operators.sequence import DEFAULT_SLICE_SECONDS
from feedkeeper.session import apply_required_conf, materialize
from feedkeeper.sources import tables


@dataclass
class Feed:
    """Outputs of the feed for files landed at or before ``as_of``, judged at ``as_of``.

    With ``reuse``, the classified submissions and the versions are written once to the
    checkpoint folder, for reports that read them from several branches (otherwise each
    branch would parse the lines and run the history windows again).
    """

    spark: SparkSession
    base_dir: str
    as_of: datetime = C.DEFAULT_AS_OF
    slice_seconds: int = DEFAULT_SLICE_SECONDS
    reuse: bool = False
    _lines: DataFrame | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        apply_required_conf(self.spark)

    @property
    def clock(self) -> Column:
        return clock(self.as_of)

    @cached_property
    def files(self) -> DataFrame:
        return tables.order_files(self.spark, self.base_dir).where(F.col("landed_at") <= self.clock)

    @cached_property
    def lines(self) -> DataFrame:
        """Every landed line with its file's landing time and channel, blank lines included."""
        if self._lines is not None:
            return self._lines
        return tables.order_lines(self.spark, self.base_dir).join(self.files, "file_path", "inner")

    @cached_property
    def parsed(self) -> DataFrame:
        return S.parse_submissions(self.lines)

    @cached_property
    def submissions(self) -> DataFrame:
        """Non-blank lines, typed, each with its first failing rule (null when accepted)."""
        subs = S.classify_submissions(self.parsed, self.clock)
        return materialize(subs) if self.reuse else subs

    @cached_property
    def rejected(self) -> DataFrame:
        return S.rejected(self.submissions)

    @cached_property
    def staged(self) -> DataFrame:
        return S.staged(self.submissions)

    @cached_property
    def versions(self) -> DataFrame:
        """History rows with bounds and event flag; of the later-added fields, ``coupon``."""
        v = H.versions(self.staged.drop("notes", "promo_pct"), self.slice_seconds)
        return materialize(v) if self.reuse else v

    @cached_property
    def history(self) -> DataFrame:
        return H.history(self.versions)

    @cached_property
    def events(self) -> DataFrame:
        return H.events(self.versions)

    @cached_property
    def current(self) -> DataFrame:
        return H.current(self.versions)
