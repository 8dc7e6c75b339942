"""Validation rules as column expressions over parsed submissions.

Each rule is one native predicate, so a whole batch is judged inside generated code with no
Python round trip. ``classify`` folds them into the first failing reason, in fixed order.
The clock is a column, so one plan can judge every row against the start of the run that
applies it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedkeeper import constants as C
from feedkeeper.functions.json_fields import finite


def clock(as_of: datetime | str | Column) -> Column:
    """A timestamp column for a clock given as a column, a datetime or ISO text."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, datetime):
        return F.lit(as_of).cast("timestamp")
    return F.lit(as_of).cast("timestamp")


def clock_text(as_of: Column) -> Column:
    """The clock written yyyy-MM-ddTHH:mm:ssZ, the form the future-date rule compares against."""
    return F.date_format(as_of, C.AS_OF_TEXT_FORMAT)


def required_ok() -> Column:
    """A JSON object whose six required fields are present, non-null and not exactly ""."""
    ok = F.col("is_object")
    for name in C.REQUIRED_FIELDS:
        k = F.col(f"k_{name}")
        present = k.isNotNull() & (k != "VOID")
        not_empty = ~((k == "STRING") & (F.col(f"s_{name}") == ""))
        ok = ok & present & not_empty
    return F.coalesce(ok, F.lit(False))


def quantity_ok() -> Column:
    """quantity is a JSON integer of at least 1 (2.0, "2" and true fail)."""
    return F.coalesce(F.col("is_object") & (F.col("quantity") >= 1), F.lit(False))


def amount_ok() -> Column:
    """unit_price is a finite JSON number and quantity times unit_price is positive.

    ``unit_price`` holds only finite numbers, so a quoted price, NaN or an infinity fails.

    The quantity's numeric value is used whatever its JSON number kind; when it is not a
    finite number the rule fails.
    """
    q = F.col("quantity_num")
    p = F.col("unit_price")
    return F.coalesce(F.col("is_object") & finite(q) & p.isNotNull() & (q * p > 0), F.lit(False))


def date_ok(as_of: Column) -> Column:
    """order_date is not a string greater, by code point, than the clock's text form."""
    future = F.col("s_order_date") > clock_text(as_of)
    return F.col("is_object") & ~F.coalesce(future, F.lit(False))


def order_date_form_ok() -> Column:
    return F.col("order_ts").isNotNull()


def sequence_ok() -> Column:
    return F.col("created_ts").isNotNull()


def classify(as_of: Column) -> Column:
    """First failing reason in rule order, or null when the submission is accepted."""
    return (
        F.when(~required_ok(), F.lit(C.REASON_MISSING))
        .when(~quantity_ok(), F.lit(C.REASON_QUANTITY))
        .when(~amount_ok(), F.lit(C.REASON_AMOUNT))
        .when(~date_ok(as_of), F.lit(C.REASON_FUTURE))
        .when(~order_date_form_ok(), F.lit(C.REASON_BAD_DATE))
        .when(~sequence_ok(), F.lit(C.REASON_SEQUENCE))
    )


def acceptable() -> Column:
    """Whether a submission passes every rule but the future-date rule, the only one that needs a clock."""
    return required_ok() & quantity_ok() & amount_ok() & order_date_form_ok() & sequence_ok()


def expectation_predicates(as_of: Column) -> dict[str, Column]:
    """The four named expectations over typed raw columns; a null outcome counts as a pass.

    They differ from the routing rules on purpose: each is judged alone, there is no
    integer or empty test on the date, and the date is compared as an instant.
    """
    def present(name: str) -> Column:
        return F.col(name).isNotNull() & (F.col(name) != "")

    required = (
        present("order_id")
        & present("customer_id")
        & present("item_name")
        & F.col("quantity").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("order_date").isNotNull()
    )
    return {
        "valid_required_fields": required,
        "valid_quantity": F.col("quantity") > 0,
        "valid_amount": F.col("quantity") * F.col("unit_price") > 0,
        "valid_order_date": F.col("order_ts") <= as_of,
    }
