"""Finds personal data in texts, also where it is disguised, and tells where it stands in the source.

A text is searched as it is, then once more after three transducers have undone common disguises:
look-alike and invisible characters, digits written as words, and words or brackets in place of ``@``
and ``.``. A transducer keeps, for every character it writes, the span it came from; what is found in
the rewritten text is mapped back through these spans to characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.batches import map_texts, texts_of

KINDS = ("email", "ip", "card", "phone")
FOUND = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")

# Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "Α": "A", "Β": "B", "Ε": "E", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Χ": "X",
    "ο": "o", "ν": "v", "․": ".", "。": ".", "‐": "-", "‑": "-", "–": "-", "−": "-",
}
# Zero to nine in English, German, French and Spanish.
DIGIT_WORDS = [
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
]
DIGIT_OF = {word: str(i) for line in DIGIT_WORDS for i, word in enumerate(line.split())}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The characters before each ``@`` that may belong to it are read backwards, so long runs are read once."""
    free = 0
    for m in DOMAIN.finditer(text):
        at = m.start()
        last = max(free, text.rfind("@", free, at) + 1)
        before = text[last:at]
        start = at - (len(before) - len(before.rstrip(LOCAL)))
        if start < at:
            yield start, m.end()
            free = m.end()


def find_plain(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of undisguised data, leftmost first and without overlaps in each kind."""
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.groups()):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", m[0])
        if len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
                yield "phone", *m.span()


@dataclass
class Rewritten:
    """A text with, for each character, where the source characters it stands for start and end."""

    text: str
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, text: str) -> Rewritten:
        at = np.arange(len(text) + 1, dtype=np.int32)
        return cls(text, at[:-1], at[1:])


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of ``pattern`` by what ``write`` makes of it."""

    pattern: re.Pattern
    write: Callable[[re.Match], str]

    def __call__(self, source: Rewritten) -> Rewritten:
        texts, starts, ends, at = [], [], [], 0
        for m in self.pattern.finditer(source.text):
            new = self.write(m)
            kept = slice(at, m.start())
            texts += [source.text[kept], new]
            starts += [source.start[kept], np.full(len(new), source.start[m.start()])]
            ends += [source.end[kept], np.full(len(new), source.end[m.end() - 1])]
            at = m.end()
        if not at:
            return source
        texts.append(source.text[at:])
        return Rewritten("".join(texts), np.concatenate([*starts, source.start[at:]]), np.concatenate([*ends, source.end[at:]]))


def _plain_character(m: re.Match) -> str:
    """The ASCII form of look-alike, full-width and foreign digit characters; none for invisible ones."""
    out = []
    for c in m[0]:
        digit = unicodedata.decimal(c, None)
        wide = unicodedata.normalize("NFKC", c)
        out.append(LOOKALIKES.get(c) or (str(digit) if digit is not None else wide if wide.isascii() else ""))
    return "".join(out)


def _spelled(m: re.Match) -> str:
    return "".join(DIGIT_OF.get(w, w if w.isdigit() else "") for w in re.split(r"[\s,-]+", m[0].lower()))


_WORD = "|".join(sorted(DIGIT_OF, key=len, reverse=True))
_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_DOT = rf"(?:{_OPEN}(?:dot|punkt|point|punto|\.){_CLOSE}|\s+dot\s+)"
TRANSDUCERS = (
    # Full-width forms, mathematical letters and digits, foreign digits, invisible characters, look-alikes.
    Transducer(
        re.compile("[" + re.escape("".join(LOOKALIKES)) + "！-～\U0001d400-\U0001d7ff٠-٩۰-۹०-९­​-‍⁠﻿]+"),
        _plain_character,
    ),
    # Three or more digits in a row of which the first is a word.
    Transducer(re.compile(rf"\b(?:{_WORD})(?:[\s,-]+(?:{_WORD}|[0-9])){{2,}}\b", re.IGNORECASE), _spelled),
    Transducer(re.compile(r"\bplus\s+(?=[0-9])", re.IGNORECASE), lambda m: "+"),
    # "at" in brackets, or bare where a spelled dot follows the next word.
    Transducer(
        re.compile(rf"(?<=[A-Za-z0-9_%+-])(?:{_OPEN}(?:at|ät|arobase|arroba|@){_CLOSE}|\s+at\s+(?=[A-Za-z0-9-]+{_DOT}[A-Za-z0-9]))", re.IGNORECASE),
        lambda m: "@",
    ),
    Transducer(re.compile(rf"(?<=[A-Za-z0-9]){_DOT}(?=[A-Za-z0-9])", re.IGNORECASE), lambda m: "."),
)


def find_disguised(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end, in ``text``, of data that can be read once disguises are undone."""
    source = Rewritten.of(text)
    plain = source
    for undo in TRANSDUCERS:
        plain = undo(plain)
    if plain is not source:
        for kind, start, end in find_plain(plain.text):
            yield kind, int(plain.start[start]), int(plain.end[end - 1])


def find(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it is disguised, by start and kind. Disguised data that plain data covers is left out."""
    found = list(find_plain(text))
    spans = {kind: sorted((s, e) for k, s, e in found if k == kind) for kind in KINDS}
    all_found = [(*x, False) for x in found]
    for kind, start, end in find_disguised(text):
        plain = spans[kind]
        at = np.searchsorted([s for s, _ in plain], start, side="right") - 1 if plain else -1
        if at < 0 or plain[at][1] < end:
            all_found.append((kind, start, end, True))
    return sorted(all_found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``found`` for every row of ``docs``: spans by start, then kind, in code points, end exclusive.

    Each span has its ``kind`` (email, ip, card or phone) and whether it was ``disguised``. A null or
    empty text has none. Repeated rows and rows without an id are kept; other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [[dict(zip(("kind", "start", "end", "disguised"), x)) for x in find(t)] for t in batch["text"].to_pylist()]
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(span))], ["doc_id", "found"])

    texts = texts_of(docs, id_col, text_col)
    return map_texts(texts, work, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, found {FOUND}")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by its kind in brackets; overlapping spans by the first's kind.

    A null text stays null. All rows and other columns are kept as they are.
    """

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(_masked, na_action="ignore")

    return docs.select(*(masked(docs[c]).alias(c) if c == text_col else docs[c] for c in docs.columns))


def _masked(text: str) -> str:
    parts, at = [], 0
    for kind, start, end, _ in find(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
