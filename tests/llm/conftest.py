"""Small tables of documents with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, source string, ids string, value string, place string, line string, `group` string, found string"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = ["an", "the", "or", "in", "ti", "ré", "über", "so", "la", "mo"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(["", "", ",", ".\n"]) for _ in range(words))


def odd_texts() -> list[str | None]:
    long = prose(1, 30_000)
    page = prose(2, 200)
    return [
        None,
        "",
        " ",
        "\n\n  \n",
        "one",
        "Two Words",
        page,
        page,
        page.replace("the", "THE", 3),
        page + " and a little more",
        prose(3, 120) + page[:400] + prose(4, 80),
        long,
        "漢字 かな 😀 é İ ΑΣ ▁▁ <s> <|endoftext|> <|startoftext|>x",
        "a" * 700,
        "tab\there  two   three" + " " * 50 + "end ",
        "don't we'll 'tis 12345 ...!? ﬁ",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, one null id, one repeated row, and columns whose names the operators use themselves."""
    rows = [(i, t, f"s{i % 3}", *["x"] * 6) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, (None, "no id here", None, *[None] * 6), rows[5]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
