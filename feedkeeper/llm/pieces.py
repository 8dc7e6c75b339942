"""Encoding and decoding with a SentencePiece BPE model, by vectorised merge rounds.

Words (a run of spaces and what follows it) never share a token, so each is encoded once per
task and kept. New words are encoded together: all their characters lie in one flat array; each
round finds the best-ranked pair of every segment, merges all its occurrences from the left, and
closes the gaps, until no pair is left. Characters that no vocabulary piece holds side by side
part a word into segments at the start.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from feedkeeper.llm.batches import list_array, map_texts, texts_of

SPACE = "▁"  # stands for a space in vocabulary pieces
SPACES_AND_WORD = re.compile(r" +[^ ]*")
KEPT_WORDS = 300_000
LEARNT_TOGETHER = 1 << 18  # characters of new words in the arrays of one call
NONE = np.iinfo(np.int64).max
NORMAL, UNKNOWN, BYTE = 1, 2, 6  # kinds of pieces in a model file


class PieceCodec:
    """The vocabulary of one model file, and the words encoded so far."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        trainer, normalizer = model.trainer_spec, model.normalizer_spec
        plain = normalizer.add_dummy_prefix and not normalizer.remove_extra_whitespaces and not normalizer.precompiled_charsmap
        if trainer.model_type != 2 or not trainer.byte_fallback or not plain:
            raise ValueError("needs a BPE model with byte fallback, a leading space and no normalisation")
        pieces = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type == NORMAL]
        if any(SPACE in p.lstrip(SPACE) for _, p, _ in pieces):
            raise ValueError("needs a vocabulary without pieces that span words")
        self.end_id, self.n = trainer.eos_id, len(model.pieces)
        self.surface = [b""] * self.n
        self.bytes = np.zeros(256, np.int64)
        for i, p in enumerate(model.pieces):
            if p.type == NORMAL:
                self.surface[i] = p.piece.replace(SPACE, " ").encode()
            elif p.type == UNKNOWN:
                self.surface[i] = trainer.unk_surface.encode()
            elif p.type == BYTE:
                self.surface[i] = bytes([int(p.piece[1:-1], 16)])
                self.bytes[self.surface[i][0]] = i
        self._rank_pairs(pieces)
        self.longest_space_run = max([1, *(len(p) for _, p, _ in pieces if not p.strip(SPACE))])
        self.kept_words = kept_words
        self.known: dict[str, bytes] = {}

    def _rank_pairs(self, pieces: list[tuple[int, str, float]]) -> None:
        """Tables by sorted key: character to symbol, symbol pair to merged symbol, neighbouring characters."""
        symbol = {p: i for i, p, _ in pieces}
        for p in list(symbol):
            for c in p:  # a character that is no piece itself may still be merged
                symbol.setdefault(c, self.n + ord(c))
        chars = sorted((ord(p), i) for p, i in symbol.items() if len(p) == 1)
        self.chars, self.char_symbols = (np.array(x, np.int64) for x in zip(*chars))
        scores = sorted({s for _, _, s in pieces}, reverse=True)
        place = {s: k for k, s in enumerate(scores)}
        pairs = sorted(
            (self._pair(symbol[p[:k]], symbol[p[k:]]), i, place[s])
            for i, p, s in pieces
            for k in range(1, len(p))
            if p[:k] in symbol and p[k:] in symbol
        )
        self.pairs, self.merged, self.rank = (np.array(x, np.int64) for x in zip(*pairs))
        together = {(ord(a) << 32) | ord(b) for _, p, _ in pieces for a, b in zip(p, p[1:])}
        self.together = np.array(sorted(together), np.int64)
        tied = {place[s] for s, n in zip(*np.unique([s for _, p, s in pieces if len(p) > 1], return_counts=True)) if n > 1}
        self.tied = np.array(sorted(tied), np.int64)  # ranks of several pieces merge one at a time

    @staticmethod
    def _pair(a, b):
        return (a << 32) | b

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; rank ``NONE`` where there is none."""
        key = self._pair(left, right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.rank[at], NONE), self.merged[at]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and where each word's begin; a word starts with its spaces."""
        points = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word_starts = np.cumsum(sizes) - sizes
        at = np.minimum(np.searchsorted(self.chars, points), len(self.chars) - 1)
        symbols = np.where(self.chars[at] == points, self.char_symbols[at], self.n + points)
        neighbours = (points[:-1] << 32) | points[1:]
        at = np.minimum(np.searchsorted(self.together, neighbours), len(self.together) - 1)
        first = np.ones(len(points), bool)
        first[1:] = self.together[at] != neighbours
        first[word_starts] = True
        where, ids = self._merge(symbols, first)
        where, ids = self._spell_bytes(where, ids)
        return ids, np.searchsorted(where, word_starts)

    def _merge(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over segments, which begin where ``first`` is true; places and symbols left."""
        places = np.arange(len(symbols))
        rank, merged = np.full(len(symbols), NONE), np.zeros(len(symbols), np.int64)
        rank[:-1], merged[:-1] = self._look_up(symbols[:-1], symbols[1:])
        rank[:-1][first[1:]] = NONE
        done = []
        while len(symbols):
            starts = np.flatnonzero(first)
            best = np.minimum.reduceat(rank, starts)
            lengths = np.diff(starts, append=len(symbols))
            open_ = np.repeat(best < NONE, lengths)
            done.append((places[~open_], symbols[~open_]))
            best = np.repeat(best, lengths)[open_]
            places, symbols, first, rank, merged = (x[open_] for x in (places, symbols, first, rank, merged))
            if not len(symbols):
                break
            chosen = np.flatnonzero(rank == best)
            segment = np.cumsum(first)[chosen]
            new_run = np.diff(chosen, prepend=-2) != 1
            new_run |= np.diff(segment, prepend=-1) != 0
            step = np.arange(len(chosen)) - np.maximum.accumulate(np.where(new_run, np.arange(len(chosen)), 0))
            take = step % 2 == 0
            take &= ~np.isin(best[chosen], self.tied) | (np.diff(segment, prepend=-1) != 0)
            chosen = chosen[take]
            symbols[chosen] = merged[chosen]
            stays = np.ones(len(symbols), bool)
            stays[chosen + 1] = False
            chosen = chosen - np.searchsorted(chosen, chosen)  # each earlier merge closes one gap
            places, symbols, first, rank, merged = (x[stays] for x in (places, symbols, first, rank, merged))
            changed = np.concatenate([chosen, chosen[chosen > 0] - 1])
            last = changed + 1 >= len(symbols)
            following = np.where(last, changed, changed + 1)
            rank[changed], merged[changed] = self._look_up(symbols[changed], symbols[following])
            rank[changed[last | first[following]]] = NONE
        where = np.concatenate([p for p, _ in done])
        order = np.argsort(where)
        return where[order], np.concatenate([s for _, s in done])[order]

    def _spell_bytes(self, where: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by the ids of their UTF-8 bytes."""
        odd = np.flatnonzero(ids >= self.n)
        if not len(odd):
            return where, ids
        spelled = [chr(c).encode() for c in (ids[odd] - self.n).tolist()]
        times = np.ones(len(ids), np.int64)
        times[odd] = list(map(len, spelled))
        out = np.repeat(ids, times)
        out[np.repeat(ids >= self.n, times)] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        return np.repeat(where, times), out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, without begin or end id, as 32-bit integers."""
        split = list(map(self._words, texts))
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > self.kept_words:
            self.known.clear()
            new = set().union(*split)
        words, sizes = list(new), np.fromiter(map(len, new), np.int64, len(new))
        cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum() + LEARNT_TOGETHER, LEARNT_TOGETHER))
        for start, end in zip(cuts, cuts[1:]):
            self._learn(words[start:end])
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) for words in split]

    @staticmethod
    def _words(text: str) -> list[str]:
        """The words of a text, each without the last space before it; the first gets one first."""
        text = text.replace(SPACE, " ")
        if "  " in text or text[:1] == " ":
            return [w[1:] for w in SPACES_AND_WORD.findall(" " + text)]
        return text.split(" ") if text else []

    def _learn(self, words: list[str]) -> None:
        """Encode words, given without their last leading space, and keep their ids.

        Spaces merge from the left into runs of the longest length, so whole such runs are cut off.
        """
        parts, first_part = [], []
        for w in words:
            first_part.append(len(parts))
            if w[:1] == " ":
                runs = (len(w) - len(w.lstrip(" "))) // self.longest_space_run
                parts += [" " * self.longest_space_run] * runs
                w = w[runs * self.longest_space_run :]
            parts.append(" " + w)
        if not parts:
            return
        ids, starts = self.encode_words(parts)
        starts = (starts[first_part] * 4).tolist()
        ids = ids.astype(np.int32).tobytes()
        self.known.update(zip(words, map(ids.__getitem__, map(slice, starts, [*starts[1:], len(ids)]))))

    def decode(self, ids: list[int]) -> str:
        """The text of ids: control ids are silent, and the leading space that encoding adds is dropped."""
        return b"".join(map(self.surface.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


@lru_cache(2)
def codec(path: str) -> PieceCodec:
    """The codec of a model, shared by the tasks of one worker process."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (the text's ids, then the end id), one row per row of ``docs``.

    A null or empty text has the end id only. Null ids and repeated rows are kept; other columns
    are ignored.
    """

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = codec(model_file)
        end = np.int32(own.end_id).tobytes()
        found = [x + end for x in own.encode(batch["text"].to_pylist())]
        ids = list_array(np.frombuffer(b"".join(found), np.int32), [len(x) // 4 for x in found])
        return pa.record_batch([batch["doc_id"], ids], ["doc_id", "ids"])

    texts = texts_of(docs, id_col, text_col)
    return map_texts(texts, encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids in column ``to``; null ids give a null text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        own = codec(model_file)
        return ids.map(lambda x: None if x is None else own.decode(x.tolist()))

    return encoded.withColumn(to, decode(encoded[ids_col]))
