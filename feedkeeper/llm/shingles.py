"""Sets of hashed word shingles, worked out for many texts at once.

Words are runs of bytes other than space and the control characters 9 to 13, with A-Z in lower
case. A text's set holds each run of five words; a text of fewer words has its whole sequence as
its only shingle, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from feedkeeper.llm.order_fingerprints import mix

WORDS = 5
TOGETHER = 1 << 18
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint64)
BYTE_VALUES = mix(LOWER + np.uint64(1))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        x = np.full(n, base, np.uint64)
        x[0] = 1
        out.append(np.cumprod(x))
    return tuple(out)


POWERS = powers(2 * TOGETHER)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte's place of each word of ``data``, which begins and ends with a space."""
    up, down = POWERS if len(data) <= len(POWERS[0]) else powers(len(data))
    edge = np.flatnonzero(np.diff(IS_SPACE[data]))
    starts, ends = edge[::2] + 1, edge[1::2] + 1
    sums = np.cumsum(BYTE_VALUES[data] * up[: len(data)])
    return mix((sums[ends - 1] - sums[starts - 1]) * down[starts] + (ends - starts).astype(np.uint64)), starts


def _sets(texts: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    words, places = word_hashes(data)
    text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(places, text_starts)
    # Joined in order by one polynomial; the runs that cross texts are never read.
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    runs = np.zeros(len(words), np.uint64)
    for i in range(WORDS):
        runs = runs * np.uint64(BASE) + padded[i : i + len(words)]
    runs = mix(runs)
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= WORDS:
            own = np.sort(runs[start : end - WORDS + 1])
            own = own[np.flatnonzero(np.diff(own, prepend=~own[:1]))]
        elif end > start:
            own = words[start:end]
            whole = np.uint64(end - start)
            for w in own:
                whole = mix(np.array([whole]) * np.uint64(BASE) + w)[0]
            own = np.array([whole])
        else:
            own = words[:0]
        out.append(own)
    return out


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct hashes (unsigned 64-bit) of each text's shingles."""
    some, held = [], 0
    for t in texts:
        if some and held + len(t) > TOGETHER:
            yield from _sets(some)
            some, held = [], 0
        some.append(t)
        held += len(t) + 1
    if some:
        yield from _sets(some)
