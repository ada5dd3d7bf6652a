"""Suffix arrays of byte strings by induced sorting, with numpy doing one character's
bucket at a time."""

from __future__ import annotations

import numpy as np


def suffix_kinds(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it.  The end counts as smallest."""
    change = np.flatnonzero(text[:-1] != text[1:])
    rises = np.append(text[change] < text[change + 1], False)
    return np.repeat(rises, np.diff(np.concatenate([[-1], change, [len(text) - 1]])))


def scattered(array: np.ndarray, places: np.ndarray, positions: np.ndarray, chars: np.ndarray, step: int) -> None:
    """Put positions into the buckets of their characters, in order, from each bucket's
    next free place onward (``step`` 1) or backward (-1)."""
    order = np.argsort(chars, kind="stable")
    counts = np.bincount(chars, minlength=256)
    within = np.arange(len(chars)) - np.repeat(np.cumsum(counts) - counts, counts)
    array[np.repeat(places, counts) + step * within] = positions[order]
    places += step * counts


def induced(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the order of the leftmost smaller ones.

    A first sweep over the buckets places the larger suffixes in front of each bucket, a
    second one backwards places the smaller ones at its end."""
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    heads, order = ends - counts, np.empty(len(text), np.int32)
    free, first = heads.copy(), text[leftmost]
    starts = np.searchsorted(first, np.arange(257))

    def sweep(positions: np.ndarray, char: int, kind: bool, step: int) -> np.ndarray:
        """Place the preceding suffixes of one kind; return those of the same bucket."""
        before = positions[positions > 0] - 1
        before = before[smaller[before] == kind]
        chars = text[before]
        scattered(order, free, before, chars, step)
        return before[chars == char]

    last = len(text) - 1
    if not smaller[last]:
        order[free[text[last]]] = last
        free[text[last]] += 1
    for char in np.flatnonzero(counts).tolist():
        new = order[heads[char]:free[char]].copy()
        while len(new):
            new = sweep(new, char, False, 1)
        sweep(leftmost[starts[char]:starts[char + 1]], char, False, 1)

    larger_ends = free
    free = ends - 1
    for char in np.flatnonzero(counts)[::-1].tolist():
        new = order[free[char] + 1:ends[char]][::-1].copy()
        while len(new):
            new = sweep(new, char, True, -1)
        sweep(order[heads[char]:larger_ends[char]][::-1], char, True, -1)
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of a uint8 array, ordered by their first ``depth``
    bytes at least.

    Leftmost smaller suffixes cut the text into pieces.  Induced sorting orders the
    pieces and gives equal ones the same name.  Pairs of neighbouring names are then
    named in turn, and pairs of pairs, until the names cover ``depth`` bytes or differ.
    """
    if not len(text):
        return np.empty(0, np.int32)
    smaller = suffix_kinds(text)
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if len(leftmost) > 1:
        order = induced(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        order = order[is_leftmost[order]]
        names = piece_names(text, leftmost, order)
        covered = 2
        while covered < depth and names.max() < len(names):
            step = max(1, covered // 2)
            following = np.concatenate([names[step:], np.zeros(min(step, len(names)), np.int64)])[:len(names)]
            pairs = names * (len(names) + 1) + following
            by_pair = np.argsort(pairs)
            names[by_pair] = np.cumsum(np.diff(pairs[by_pair], prepend=-1) != 0)
            covered *= 2
        leftmost = leftmost[np.argsort(names)]
    return induced(text, smaller, leftmost)


def piece_names(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks from 1 for the pieces between leftmost smaller suffixes, next one's first
    byte included; equal pieces share a rank.  ``order`` has the pieces sorted."""
    ends = np.append(leftmost[1:] + 1, len(text))
    index = np.empty(len(text), np.int32)
    index[leftmost] = np.arange(len(leftmost), dtype=np.int32)
    ranked = index[order]
    size = (ends - leftmost)[ranked]
    same = np.flatnonzero(size[1:] == size[:-1])
    a, b, left = order[same], order[same + 1], size[same].copy()
    equal = np.zeros(len(order), bool)
    at = 0
    while len(same):
        alike = text[a + at] == text[b + at]
        same, a, b, left = same[alike], a[alike], b[alike], left[alike]
        at += 1
        done = left == at
        equal[same[done] + 1] = True
        same, a, b, left = same[~done], a[~done], b[~done], left[~done]
    names = np.empty(len(leftmost), np.int64)
    names[ranked] = np.cumsum(~equal)
    return names


def repeated(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place but the first of a suffix array, whether its suffix shares the first
    ``length`` bytes with the one before.

    This is the permuted common-prefix array cut off at ``length``: pairs are compared
    in text positions, eight bytes at a time, as long as they agree."""
    padded = np.concatenate([text, np.arange(8, dtype=np.uint8)])
    words = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))
    fits = order + length <= len(text)
    alive = np.flatnonzero(fits[1:] & fits[:-1])
    for at in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        alive = alive[words[order[alive] + at] == words[order[alive + 1] + at]]
    same = np.zeros(max(0, len(order) - 1), bool)
    same[alive] = True
    return same
