"""Hashed word-shingle sets of many texts at once, in numpy.

Words are runs of bytes other than the space and the ASCII controls tab to carriage
return, with A-Z lower-cased. A text's set holds a 64-bit hash of every run of ``WIDTH``
words; a text with fewer words has one shingle, the whole sequence; one without words has
none.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marketlens.llm.tokens import utf8

WIDTH = 5
#: Bytes of text hashed at a time, few enough for a core's cache; a longer text is hashed by itself.
AT_ONCE = 1 << 17

_RANDOM = np.random.default_rng(20240229)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BYTES[_SEPARATOR] = 0
_PLACES = _RANDOM.integers(1, 1 << 63, WIDTH, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xCA4BCAA75EC3F625)
    return h ^ (h >> np.uint64(32))


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the step, from the first on, and those of its inverse, from 1 on."""
    up = np.cumprod(np.full(n, _STEP, np.uint64))
    down = np.cumprod(np.append(np.uint64(1), np.full(n - 1, pow(_STEP, -1, 1 << 64), np.uint64)))
    return up, down


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and how many words come before each text."""
    inside = ~_SEPARATOR[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[starts] = inside[starts]  # a word never reaches into the next text
    begins = np.flatnonzero(first)
    before = np.searchsorted(begins, offsets)
    if not len(begins):
        return np.empty(0, np.uint64), before
    up, down = _powers(max(AT_ONCE, len(data)))
    # Bytes are weighted by their place in the data; the inverse makes that the place in the word.
    hashed = _BYTES[data]
    hashed *= up[: len(data)]
    return mix(np.add.reduceat(hashed, begins) * down[begins]), before


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for short arrays this is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of every text, in order; NULL counts as empty."""
    offsets, data = utf8(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + AT_ONCE, "right")) - 1)
        words, before = _word_hashes(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        runs = np.zeros(max(0, len(words) - WIDTH + 1), np.uint64)
        for k, factor in enumerate(_PLACES):
            runs += words[k : k + len(runs)] * factor
        runs = mix(runs)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            if b - a >= WIDTH:
                yield distinct(runs[a : b - WIDTH + 1])
            else:
                few = words[a:b]
                yield mix((few * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else few
        i = j
