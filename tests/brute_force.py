"""A slow, obvious model of the feed for small inputs, used to check the Spark jobs.

It classifies each line with Python's JSON decoder and replays the job history one run at a
time, keeping the history in a dict, exactly as the rules read. Only for test-sized tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import duckdb

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$")
REQUIRED = ["order_id", "customer_id", "item_name", "quantity", "unit_price", "order_date"]
TRACKED = ["customer_id", "item_name", "quantity", "unit_price", "order_date"]
UTC = dt.timezone.utc


def parse_instant(s):
    if not isinstance(s, str) or not ISO.match(s):
        return None
    text = s.replace("Z", "+00:00")
    m = re.match(r"^(.*T\d\d:\d\d:\d\d)(\.\d+)?(.*)$", text)
    frac = (m.group(2) or "")[:7].ljust(7, "0") if m.group(2) else ""
    try:
        t = dt.datetime.fromisoformat(m.group(1) + frac + m.group(3))
    except ValueError:
        return None
    return t.astimezone(UTC).replace(tzinfo=None)


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def classify(payload: str, as_of: dt.datetime):
    """(reason, record) for one non-blank line judged at ``as_of``."""
    try:
        obj = json.loads(payload)
    except ValueError:
        return "missing_required_field", None
    if not isinstance(obj, dict):
        return "missing_required_field", None
    for f in REQUIRED:
        v = obj.get(f)
        if v is None or (isinstance(v, str) and v == ""):
            return "missing_required_field", obj
    q = obj["quantity"]
    if not isinstance(q, int) or isinstance(q, bool) or q < 1:
        return "invalid_quantity", obj
    p = obj["unit_price"]
    if isinstance(p, bool) or not isinstance(p, (int, float)) or not math.isfinite(p) or q * p <= 0:
        return "invalid_amount", obj
    od = obj["order_date"]
    if isinstance(od, str) and od > as_of.strftime("%Y-%m-%dT%H:%M:%SZ"):
        return "future_order_date", obj
    if parse_instant(od) is None:
        return "invalid_order_date", obj
    if parse_instant(obj.get("created_time")) is None:
        return "invalid_sequence", obj
    return None, obj


def load(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    lines = con.execute(f"SELECT file_path, payload FROM read_parquet('{base}/order_lines.parquet')").fetchall()
    files = con.execute(
        f"SELECT file_path, landed_at, channel FROM read_parquet('{base}/order_files.parquet')"
    ).fetchall()
    runs = con.execute(
        f"SELECT run_id, started_at, outcome, full_refresh FROM read_parquet('{base}/job_runs.parquet') ORDER BY started_at, run_id"
    ).fetchall()
    naive = lambda t: t.astimezone(UTC).replace(tzinfo=None)
    files = {f: (naive(t), c) for f, t, c in files}
    by_file = defaultdict(list)
    for f, p in lines:
        by_file[f].append(p)
    runs = [(r, naive(t), o, fr) for r, t, o, fr in runs]
    return by_file, files, runs


def replay(base: str):
    """Run the job history; returns per-run reports, change rows, stream events, final history."""
    by_file, files, runs = load(base)
    ok = [r for r in runs if r[2] == "succeeded"]
    history = {}  # (order_id, created) -> (rank, record)
    changes, events, reports = [], [], []
    prev_started = None
    watermark_src = None
    for run_id, started, _, refresh in ok:
        batch = [f for f, (t, _) in files.items() if (prev_started is None or t > prev_started) and t <= started]
        applied = [f for f, (t, _) in files.items() if t <= started] if refresh else batch
        before = dict(history)
        if refresh:
            history = {}
            watermark_src = None
        subs = rejected = 0
        for f in applied:
            landed, channel = files[f]
            for p in by_file.get(f, []):
                if not p.strip():
                    continue
                subs += 1
                reason, obj = classify(p, started)
                if reason:
                    rejected += 1
                    continue
                key = (obj["order_id"], parse_instant(obj["created_time"]))
                rank = (landed, f, p)
                rec = {
                    "customer_id": json_text(obj["customer_id"]),
                    "item_name": json_text(obj["item_name"]),
                    "quantity": obj["quantity"],
                    "unit_price": float(obj["unit_price"]),
                    "order_date": parse_instant(obj["order_date"]),
                    "file": f,
                    "landed": landed,
                }
                if key not in history or rank > history[key][0]:
                    history[key] = (rank, rec)
        new_keys = set(history) - (set() if refresh else set(before))
        state_after = bounds(history)
        state_before = bounds(before)
        for k in set(state_after) | set(state_before):
            a, b = state_after.get(k), state_before.get(k)
            if b is None:
                changes.append((run_id, "insert", k[0], k[1], a[0], a[1]["quantity"], a[1]["unit_price"]))
            elif a is None:
                changes.append((run_id, "delete", k[0], k[1], b[0], b[1]["quantity"], b[1]["unit_price"]))
            elif a != b:
                changes.append((run_id, "update", k[0], k[1], a[0], a[1]["quantity"], a[1]["unit_price"]))
        run_events = []
        per_order = defaultdict(list)
        for (o, c) in history:
            per_order[o].append(c)
        for k in new_keys:
            earlier = [c for c in per_order[k[0]] if c < k[1]]
            prev = (k[0], max(earlier)) if earlier else None
            rec = history[k][1]
            if prev is None or any(rec[c] != history[prev][1][c] for c in TRACKED):
                run_events.append((k, rec))
        wm = watermark_src - dt.timedelta(hours=2) if watermark_src is not None else None
        late_h = late_d = 0
        for k, rec in run_events:
            events.append((k[0], rec["customer_id"], rec["item_name"], rec["quantity"], rec["unit_price"],
                           rec["order_date"], k[1], run_id, rec["landed"]))
            od = rec["order_date"]
            hour_end = od.replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
            day_end = dt.datetime(od.year, od.month, od.day) + dt.timedelta(days=1)
            if wm is not None and hour_end <= wm:
                late_h += 1
            if wm is not None and day_end <= wm:
                late_d += 1
        for _, rec in run_events:
            if watermark_src is None or rec["order_date"] > watermark_src:
                watermark_src = rec["order_date"]
        reports.append((run_id, started, len(applied), subs, rejected, len(history), len(run_events), wm, late_h, late_d))
        prev_started = started
    final = [(k[0], k[1], v[0]) for k, v in bounds(history).items()]
    return reports, changes, events, final


def bounds(history):
    """(order_id, created) -> (valid_to, record)."""
    per = defaultdict(list)
    for (o, c) in history:
        per[o].append(c)
    out = {}
    for o, cs in per.items():
        cs.sort()
        for i, c in enumerate(cs):
            out[(o, c)] = (cs[i + 1] if i + 1 < len(cs) else None, history[(o, c)][1])
    return out
