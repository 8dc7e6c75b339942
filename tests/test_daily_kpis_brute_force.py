"""Daily headline figures against a rebuild per day in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from feedkeeper.plans import queries
from tests import brute_force
from tests.conftest import assert_same_rows, data_dir, spark_rows


def expected(base: str):
    by_file, files, _ = brute_force.load(base)
    days = sorted({t.date() for t, _ in files.values()})
    day = days[0]
    out = []
    while day <= days[-1]:
        as_of = dt.datetime(day.year, day.month, day.day) + dt.timedelta(days=1)
        history, rejected = {}, 0
        for f, (landed, _) in files.items():
            if landed >= as_of:
                continue
            for p in by_file.get(f, []):
                if not p.strip():
                    continue
                reason, obj = brute_force.classify(p, as_of)
                if reason:
                    rejected += 1
                    continue
                key = (obj["order_id"], brute_force.parse_instant(obj["created_time"]))
                rank = (landed, f, p)
                rec = {c: obj[c] for c in ["quantity"]}
                rec.update(
                    customer_id=brute_force.json_text(obj["customer_id"]),
                    item_name=brute_force.json_text(obj["item_name"]),
                    unit_price=float(obj["unit_price"]),
                    order_date=brute_force.parse_instant(obj["order_date"]),
                )
                if key not in history or rank > history[key][0]:
                    history[key] = (rank, rec)
        per = defaultdict(list)
        for (o, c) in history:
            per[o].append(c)
        events, amount = 0, 0.0
        for o, cs in per.items():
            cs.sort()
            prev = None
            for c in cs:
                rec = history[(o, c)][1]
                if prev is None or any(rec[k] != prev[k] for k in brute_force.TRACKED):
                    events += 1
                    amount += rec["quantity"] * rec["unit_price"]
                prev = rec
        out.append((day, events, amount if events else None, rejected, round_half_up(rejected, rejected + events), len(per)))
        day += dt.timedelta(days=1)
    return out


def round_half_up(num: int, den: int) -> float:
    from decimal import ROUND_HALF_UP, Decimal

    if den == 0:
        return 0.0
    return float((Decimal(num) / Decimal(den)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def test_daily_kpis(spark):
    base = data_dir("sf0.001")
    got = spark_rows(queries.daily_kpi_series(spark, base))
    assert_same_rows(got, expected(base), "daily_kpi_series")
