"""Personal data against plain pattern searches, and disguised forms. All addresses and numbers are made up."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedkeeper.llm.personal_data import find, find_personal_data, find_plain, luhn, mask_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def searched(text: str) -> list[tuple[str, int, int]]:
    def counts(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return {
            "email": lambda: True,
            "ip": lambda: all(int(part) <= 255 for part in found.split(".")),
            "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 10 <= len(digits) <= 15,
        }[kind]()

    return sorted((kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if counts(kind, m[0]))


PIECES = ["a", "Z9", "@", ".", "-", " ", "+1", "1.2.3.4", "255", "256", "0", "4111 1111 1111 1111", "(555) 010-9999", "x@y.zz", "é", "%", "\n", "000"]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_plain_data_equals_a_search_by_patterns(text):
    assert sorted(find_plain(text)) == searched(text)
    assert {(k, s, e) for k, s, e, disguised in find(text) if not disguised} == set(searched(text))


@pytest.mark.parametrize(
    ("text", "kind", "hidden"),
    [
        ("write to jo.doe [at] example (dot) org now", "email", "jo.doe [at] example (dot) org"),
        ("ask jo at example dot org", "email", "jo at example dot org"),
        ("schreib an jo(ät)beispiel(punkt)de!", "email", "jo(ät)beispiel(punkt)de"),
        ("is it jо@exаmple.org?", "email", "jо@exаmple.org"),
        ("jo＠example．org", "email", "jo＠example．org"),
        ("jo​@exam­ple.org", "email", "jo​@exam­ple.org"),
        ("call plus one five five five zero one zero nine nine nine nine today", "phone", "plus one five five five zero one zero nine nine nine nine"),
        ("at １９２.168.0.１", "ip", "１９２.168.0.１"),
        ("4111 1111 1111 one one one one", "card", "4111 1111 1111 one one one one"),
    ],
)
def test_disguised_data_is_found_where_it_stands_in_the_source(text, kind, hidden):
    spans = [(k, text[s:e]) for k, s, e, disguised in find(text) if disguised]
    assert spans == [(kind, hidden)]


@pytest.mark.parametrize("text", ["look at example.com", "we met at noon, dot the i", "one two three go", "es geht um einen Punkt", "Привет, мир", ""])
def test_plain_prose_is_left_alone(text):
    assert find(text) == []


def test_long_runs_end_soon():
    for run in ["a" * 300_000, "1" * 300_000, "a@" * 100_000, "+1" * 100_000, "1." * 100_000, " " * 300_000, "one " * 50_000, "a [" * 50_000]:
        find(run)


def test_tables(spark, odd_docs, no_docs):
    rows = [(1, "mail a@b.cc, +1 555 010 9999", "x"), (2, None, "y"), (3, "jo [at] b.cc", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    found = {r.doc_id: [tuple(x) for x in r.found] for r in find_personal_data(docs).collect()}
    assert found == {1: [("email", 5, 11, False), ("phone", 13, 28, False)], 2: [], 3: [("email", 0, 12, True)]}
    masked = mask_personal_data(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in masked] == [(1, "mail [email], [phone]", "x"), (2, None, "y"), (3, "[email]", None)]
    assert find_personal_data(odd_docs).count() == odd_docs.count()
    assert find_personal_data(no_docs).collect() == []
