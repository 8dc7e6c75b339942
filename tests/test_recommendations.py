"""Items bought together, with customers whose items are cut into several blocks."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

from feedkeeper.operators.reports import bought_together


def test_blocks_lose_and_double_no_pair(spark):
    owned = {"everything": [f"item {i}" for i in range(12)], "some": ["item 1", "item 3", "Item 1"], "one": ["item 5"], "": ["item 3", "item 1"]}
    rows = [(customer, item) for customer, items in owned.items() for item in items + items[:2]]
    current = spark.createDataFrame(rows, "customer_id string, item_name string")
    counts = Counter(pair for items in owned.values() for pair in permutations(items, 2))
    want = set()
    for item in {a for a, _ in counts}:
        others = sorted((-n, b) for (a, b), n in counts.items() if a == item)[:4]
        want |= {(item, rank, b, -n) for rank, (n, b) in enumerate(others, 1)}
    for block in (1, 5, 1000):
        assert {tuple(r) for r in bought_together(current, n=4, block=block).collect()} == want
