"""Validation rule cases on rows the test builds, odd ones included.

The order lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from feedkeeper.operators import submissions as S
from feedkeeper.functions.rules import clock

AS_OF = "2031-02-03T18:30:00Z"


def line(**over) -> str:
    fields = {
        "order_id": '"T-77"', "customer_id": '"buyer 5"', "item_name": '"Oak shelf"', "quantity": "4",
        "unit_price": "31.9", "order_date": '"2031-02-01T08:15:00Z"', "created_time": '"2031-02-01T08:16:40Z"',
    }
    for k, v in over.items():
        if v is None:
            fields.pop(k)
        else:
            fields[k] = v
    return "{" + ",".join(f'"{k}":{v}' for k, v in fields.items()) + "}"


CASES = [
    (line(), None),
    # All six fields must be there, not null and not empty.
    (line(order_id='""'), "missing_required_field"),
    (line(unit_price="null"), "missing_required_field"),
    (line(order_date=None), "missing_required_field"),
    (line(customer_id='"  "'), None),
    (line(order_id="8150"), None),
    # The quantity is a JSON integer from 1.
    (line(quantity="-7"), "invalid_quantity"),
    (line(quantity="4.0"), "invalid_quantity"),
    (line(quantity='"4"'), "invalid_quantity"),
    (line(quantity="false"), "invalid_quantity"),
    # The price is a finite JSON number above 0.
    (line(unit_price="0.0"), "invalid_amount"),
    (line(unit_price='"31.9"'), "invalid_amount"),
    (line(unit_price="NaN"), "invalid_amount"),
    (line(unit_price="-Infinity"), "invalid_amount"),
    (line(unit_price="2e-3"), None),
    # Dates compare as text with the clock, then must have the ISO form.
    (line(order_date='"2031-02-03T18:30:00Z"'), None),
    (line(order_date='"2031-02-03T18:30:01Z"'), "future_order_date"),
    (line(order_date='"soon"'), "future_order_date"),
    (line(order_date='"03.02.2031"'), "invalid_order_date"),
    (line(order_date='"2031-02-01T23:15:00.5+02:00"'), None),
    (line(created_time="1927000000"), "invalid_sequence"),
    (line(created_time=None), "invalid_sequence"),
    # The first rule that fails counts.
    (line(item_name="null", quantity="0", unit_price="-1"), "missing_required_field"),
    (line(quantity="0", unit_price="-1"), "invalid_quantity"),
    # Only one whole JSON object is a submission.
    (line()[:-9], "missing_required_field"),
    ("[" + line() + "]", "missing_required_field"),
    ("17", "missing_required_field"),
    (line() + " junk", "missing_required_field"),
    (line() + line(), "missing_required_field"),
    (line() + "," + line(), "missing_required_field"),
    (line() + "}", "missing_required_field"),
    (line() + "] }", "missing_required_field"),
    (line(unit_price="NaN") + "}", "missing_required_field"),
    ("  " + line() + " \t", None),
]


@pytest.mark.parametrize("payload,reason", CASES)
def test_rule_cases(spark, payload, reason):
    df = spark.createDataFrame(
        [("f", payload, dt.datetime(2031, 2, 3, 18, 30), "api")], "file_path string, payload string, landed_at timestamp, channel string"
    )
    out = S.classify_submissions(S.parse_submissions(df), clock(AS_OF)).collect()
    assert len(out) == 1
    assert out[0]["rejection_reason"] == reason


def test_blank_lines_are_not_submissions(spark):
    df = spark.createDataFrame(
        [("f", "", None, None), ("f", "   ", None, None), ("f", "\t", None, None), ("f", line(), None, None)],
        "file_path string, payload string, landed_at timestamp, channel string",
    )
    assert S.parse_submissions(df).count() == 1


def test_order_id_as_json_text(spark):
    df = spark.createDataFrame([("f", line(order_id="123"), None, None)], "file_path string, payload string, landed_at timestamp, channel string")
    assert S.parse_submissions(df).first()["order_id"] == "123"


def test_rate_rounds_once(spark):
    from pyspark.sql import functions as F

    from feedkeeper.operators.reports import rounded_rate

    rows = [(4, 362), (1, 32), (1, 160), (0, 0), (1, 3)]
    df = spark.createDataFrame(rows, "r long, d long").select(rounded_rate(F.col("r"), F.col("d")).alias("x"))
    assert [r["x"] for r in df.collect()] == [0.011, 0.0313, 0.0063, 0.0, 0.3333]
