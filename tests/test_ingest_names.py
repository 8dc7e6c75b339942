"""Fields of any name become columns, and a feed without rejections still has a quarantine."""

from __future__ import annotations

import datetime as dt

import pytest

from feedkeeper.operators.submissions import later_fields

ORDER = '"order_id":"T-1","customer_id":"b","item_name":"Shelf","quantity":1,"unit_price":2.5,"order_date":"2026-03-05T10:00:00Z","created_time":"2026-03-05T10:00:01Z"'


def test_later_fields_need_no_list(spark):
    df = spark.createDataFrame([("{" + ORDER + ',"gift":{"wrap":true}}',), ("{" + ORDER + "}",)], "payload string")
    assert [r[0] for r in df.select(later_fields(df.payload)).collect()] == ['{"gift":{"wrap":true}}', None]
