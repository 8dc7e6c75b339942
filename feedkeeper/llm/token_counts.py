"""Token counts of whole texts under a byte-level BPE vocabulary, without encoding most of the text.

Which vocabulary strings encode alone as exactly one token is proven once, by encoding the whole
vocabulary. A pre-token that is such a string counts as one; only the others are merged. Texts are
first cut before every space that a non-space follows, which always starts a new pre-token, so a
word's count is found once and kept.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedkeeper.llm.batches import map_texts, texts_of

# Contractions, words, numbers and symbols, each with the space before them, and runs of white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Beyond Latin letters the Unicode tables of two libraries may differ; such words are encoded whole.
BEYOND_LATIN = re.compile(r"[^\x00-ɏ]")
SPACE_BEFORE_SPACE = re.compile(r" (?=\s)")
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
KEPT_WORDS = 500_000


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a JSON file, without truncation or padding, on the calling task's core only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer: Tokenizer) -> set[str]:
    """The vocabulary strings that encode alone as the one token they stand for."""
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return {s for i, s, e in zip(ids, strings, encoded) if e.ids == [i]}


class TokenCounter:
    """Counts tokens of texts; remembers the counts of up to ``kept_words`` words."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self.tokenizer = load_tokenizer(path)
        self.whole = whole_tokens(self.tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kept_words = kept_words
        self.after_space: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        split = [(SPACE_BEFORE_WORD.split(t) if SPACE_BEFORE_SPACE.search(t) else t.split(" ")) for t in texts]
        counts = self._count_each([words.pop(0) for words in split])
        new = set().union(*split).difference(self.after_space)
        if len(self.after_space) + len(new) > self.kept_words:
            self.after_space.clear()
            new = set().union(*split)
        self.after_space.update(zip(new, self._count_each([" " + w for w in new])))
        known = self.after_space.__getitem__
        return [n + sum(map(known, words)) for n, words in zip(counts, split)]

    def _count_each(self, strings: list[str]) -> list[int]:
        counts, rest = [], []
        for i, s in enumerate(strings):
            if s in self.whole:
                counts.append(1)
                continue
            if BEYOND_LATIN.search(s) or any(t in s for t in self.special):
                parts = [s]
            else:
                parts = PRE_TOKEN.findall(s)
            unmerged = [p for p in parts if p not in self.whole]
            counts.append(len(parts) - len(unmerged))
            rest += [(i, p) for p in unmerged]
        encoded = self.tokenizer.encode_batch_fast([p for _, p in rest], add_special_tokens=False)
        for (i, _), e in zip(rest, encoded):
            counts[i] += len(e.ids)
        return counts


@lru_cache(2)
def counter(path: str) -> TokenCounter:
    """The counter of a vocabulary, shared by the tasks of one worker process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text, one row per row of ``docs``.

    A null or empty text has no bytes and no tokens; null ids and repeated rows are kept as they
    are; other columns are ignored. No begin or end token is counted; a special token's string
    inside a text is that one token, as in the tokenizer itself.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = counter(tokenizer_file).count(batch["text"].to_pylist())
        return pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    texts = texts_of(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    sized = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return map_texts(sized, count, f"doc_id {kind}, n_bytes long, n_tokens long")
