"""Token counts, piece encoding and packing against the tokenizer libraries."""

from __future__ import annotations

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedkeeper.llm.packing import pack
from feedkeeper.llm.pieces import decode_pieces, encode_pieces
from feedkeeper.llm.token_counts import count_tokens
from tests.llm.conftest import vocabulary


def expected(docs, result):
    """Pairs of a text ('' for null) and its rows in ``result``, for ids that are met once."""
    rows = {}
    for r in result.collect():
        rows.setdefault(r.doc_id, []).append(r)
    return [(d.text or "", rows[d.doc_id]) for d in docs.collect()]


def test_counts_are_those_of_the_tokenizer(odd_docs, no_docs):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    counts = count_tokens(odd_docs, path)
    assert counts.count() == odd_docs.count()
    for text, rows in expected(odd_docs, counts):
        assert {(r.n_bytes, r.n_tokens) for r in rows} == {(len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))}
    assert count_tokens(no_docs, path).collect() == []


def test_pieces_and_decoded_text_are_those_of_the_library(odd_docs, no_docs):
    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    coded = decode_pieces(encode_pieces(odd_docs, path), path)
    for text, rows in expected(odd_docs, coded):
        ids = [*library.encode(text), library.eos_id()]
        assert all(r.ids == ids and r.decoded == library.decode(ids) for r in rows)
    assert encode_pieces(no_docs, path).collect() == []


@pytest.mark.parametrize("length", [7, 64, 2048])
def test_packed_pieces_hold_every_id_once_and_fill_sequences(odd_docs, no_docs, length):
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack(odd_docs, path, length).collect()
    filled = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for sequence, parts in filled.items():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] == length or sequence == max(filled)
    for doc in odd_docs.dropDuplicates(["doc_id"]).collect():
        own = sorted((p for p in pieces if p.doc_id == doc.doc_id), key=lambda p: p.start)
        want = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1]
        times = 2 if doc.doc_id == 5 else 1  # the repeated row
        got = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own])
        assert len(got) == times * len(want) and (times > 1 or got.tolist() == want)
    assert pack(no_docs, path, length).collect() == []
