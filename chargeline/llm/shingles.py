"""Hashes of word n-grams for whole Arrow batches of texts, without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words in a shingle.
WIDTH = 5

#: Bytes of text hashed at once; a longer text is hashed alone.
BLOCK_BYTES = 1 << 20

_draw = np.random.default_rng(20240229)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MULTIPLIERS = _draw.integers(0, 1 << 63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHORT = _draw.integers(0, 1 << 63, WIDTH, dtype=np.uint64)


def _byte_values() -> np.ndarray:
    """A random number per byte; A to Z count as a to z, white space as nothing."""
    values = _draw.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_VALUES = _byte_values()

#: The same for words that end at punctuation too.
UNPUNCTUATED = np.where([i < 128 and not chr(i).isalnum() for i in range(256)], np.uint64(0), _VALUES)

_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; the longest list so far is kept."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in a row, and where each text starts and ends.
    Null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    size = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, size)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), offsets


def blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts of at most ``most`` bytes together."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(end, n)
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = _VALUES) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and the index of each text's first word (and the end)."""
    values = values[data]
    letters = values != 0
    begins = letters.copy()
    begins[1:] &= ~letters[:-1]
    inner = offsets[:-1][(offsets[:-1] < len(data))]
    begins[inner] = letters[inner]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), first
    sums = np.add.reduceat(values * powers(_BASE, len(data)), starts)
    return mixed(sums * powers(_INVERSE, len(data))[starts]), first


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its runs of five words; of all
    its words when it has fewer; nothing for a text without words."""
    data, offsets = text_bytes(texts)
    for a, b in blocks(offsets):
        own = offsets[a:b + 1]
        words, first = word_hashes(data[own[0]:own[-1]], own - own[0])
        runs = np.zeros(max(0, len(words) - WIDTH + 1), np.uint64)
        for k in range(WIDTH):
            runs += words[k:len(words) - WIDTH + 1 + k] * _MULTIPLIERS[k] if len(runs) else runs
        runs = mixed(runs).view(np.int64)
        for i, j in zip(first[:-1].tolist(), first[1:].tolist()):
            if j - i >= WIDTH:
                yield np.unique(runs[i:j - WIDTH + 1])
            elif j > i:
                short = (words[i:j] * _MULTIPLIERS[:j - i]).sum(dtype=np.uint64, keepdims=True) + _SHORT[j - i]
                yield mixed(short).view(np.int64)
            else:
                yield np.empty(0, np.int64)
