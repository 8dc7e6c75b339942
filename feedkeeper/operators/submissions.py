"""From landed lines to classified submissions, the quarantine and the staged accepted rows.

A submission is a line that is not blank; repeated lines count separately. Parsing and all
rules are native expressions evaluated in one projection, so this stage is a narrow,
shuffle-free map over the lines and scales with the number of scan tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeeper import constants as C
from feedkeeper.functions import json_fields as J
from feedkeeper.functions import rules as R

# Later-added fields carried as columns, with the JSON kind each holds in the feed.
LATER_STRING_FIELDS = ["coupon", "notes"]
LATER_INTEGER_FIELDS = ["promo_pct"]


def computed_once(df: DataFrame) -> DataFrame:
    """Hand the columns on through a generator so later filters cannot be pushed below it.

    A filter on a parsed or classified column would otherwise be pushed under the projection
    that computes it, with the whole parse inlined into the filter, and the JSON work would
    run again for the filter and for every later reference.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parse_submissions(lines: DataFrame) -> DataFrame:
    """Parse the non-blank lines; see ``parse_lines``."""
    return parse_lines(lines).where(~F.col("is_blank")).drop("is_blank")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed fields while keeping every JSON kind needed by the rules.

    Input needs ``payload``; all other input columns pass through. Adds ``is_blank``,
    ``is_object``; for each
    of the seven fields its kind ``k_<f>``; text values of the id, name and time fields;
    ``s_order_date`` (the value only when a JSON string); ``quantity`` (JSON integer only),
    ``quantity_num`` (any number), ``unit_price`` (finite number only); ``order_ts`` and
    ``created_ts`` for text of the ISO form; and the later fields.
    """
    payload = F.col("payload")
    later = LATER_STRING_FIELDS + LATER_INTEGER_FIELDS
    fields = C.ORDER_FIELDS + later
    # One column per step, each computed once: the parsed line, then each member, then its
    # kind, then the values that read the member by its kind.
    base = lines.withColumns({"is_blank": J.blank(payload), "_v": J.parse_line(payload)})
    base = base.withColumns({f"_m_{n}": J.member(F.col("_v"), n) for n in fields})
    base = base.withColumns(
        {"is_object": J.is_object(F.col("_v")), **{f"k_{n}": J.kind(F.col(f"_m_{n}")) for n in fields}}
    )
    m = {n: F.col(f"_m_{n}") for n in fields}
    k = {n: F.col(f"k_{n}") for n in fields}
    cols: dict[str, Column] = {}
    # String-valued fields: JSON text when another kind, so an id given as a number stays visible.
    for name in ["order_id", "customer_id", "item_name", "order_date", "created_time"]:
        cols[name] = J.text_value(m[name], k[name])
    for name in C.ORDER_FIELDS:
        cols[f"s_{name}"] = J.string_only(m[name], k[name])
    cols["quantity"] = J.integer_value(m["quantity"], k["quantity"])
    cols["quantity_num"] = J.number_value(m["quantity"], k["quantity"])
    price = J.number_value(m["unit_price"], k["unit_price"])
    cols["unit_price"] = F.when(J.finite(price), price)
    for name in LATER_STRING_FIELDS:
        cols[name] = J.string_only(m[name], k[name])
    for name in LATER_INTEGER_FIELDS:
        cols[name] = J.integer_value(m[name], k[name])
    out = base.withColumns(cols)
    out = out.withColumns(
        {
            "order_ts": J.iso_instant(F.col("s_order_date")),
            "created_ts": J.iso_instant(F.col("s_created_time")),
        }
    )
    return computed_once(out.drop("_v", *[f"_m_{n}" for n in fields], *[f"k_{n}" for n in later]))


def later_fields(payload: Column) -> Column:
    """JSON text of all fields of a line beyond the order's own seven; null without any."""
    every = F.try_variant_get(J.parse_line(payload), "$", "map<string,variant>")
    later = F.map_filter(every, lambda name, _: ~name.isin(C.ORDER_FIELDS))
    return F.when(F.size(later) > 0, F.to_json(later))


def classify_submissions(subs: DataFrame, as_of: datetime | str | Column) -> DataFrame:
    """Add ``rejection_reason``: the first failing rule in order, or null when accepted."""
    return computed_once(subs.withColumn("rejection_reason", R.classify(R.clock(as_of))))


def with_rule_flags(subs: DataFrame, as_of: datetime | str | Column) -> DataFrame:
    """Add the four rule outcomes, each judged alone: required_ok, quantity_ok, amount_ok, date_ok."""
    clock = R.clock(as_of)
    return subs.withColumns(
        {
            "required_ok": R.required_ok(),
            "quantity_ok": R.quantity_ok(),
            "amount_ok": R.amount_ok(),
            "date_ok": R.date_ok(clock),
        }
    )


def with_raw_names(subs: DataFrame) -> DataFrame:
    """Also name the line, its file and landing time as the raw submissions table does, for conditions over it."""
    return subs.withColumns({"_raw": F.col("payload"), "_source_file": F.col("file_path"), "_ingest_ts": F.col("landed_at")})


def with_user_rules(subs: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge classified submissions by named SQL conditions as well; needs the names of ``with_raw_names``.

    Adds ``failed_rules``, the names of the conditions that are false, in the order of ``rules``; a
    condition that is null passes. A submission that no built-in rule rejects gets the first as its
    ``rejection_reason``.
    """
    failed = F.array_compact(F.array(*(F.when(~F.expr(rule), F.lit(name)) for name, rule in rules.items())).cast("array<string>"))
    reason = F.coalesce("rejection_reason", F.try_element_at("failed_rules", F.lit(1)))
    return subs.withColumn("failed_rules", failed).withColumn("rejection_reason", reason)


def rejected(classified: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected submission with its reason and raw payload.

    ``raw_payload`` is the line itself, the exact JSON text the client sent; ``rejected_at``
    is the processing time, the file's landing time.
    """
    return classified.where(F.col("rejection_reason").isNotNull()).select(
        "order_id",
        F.col("payload").alias("raw_payload"),
        "rejection_reason",
        F.col("file_path").alias("_source_file"),
        F.col("landed_at").alias("_ingest_ts"),
        F.col("landed_at").alias("rejected_at"),
    )


def staged(classified: DataFrame) -> DataFrame:
    """Accepted submissions with typed times, ready for versioning; later fields kept."""
    return classified.where(F.col("rejection_reason").isNull()).select(
        "order_id",
        "customer_id",
        "item_name",
        "quantity",
        "unit_price",
        F.col("order_ts").alias("order_date"),
        F.col("created_ts").alias("created_time"),
        *LATER_STRING_FIELDS,
        *LATER_INTEGER_FIELDS,
        "file_path",
        "landed_at",
        "channel",
        "payload",
    )
