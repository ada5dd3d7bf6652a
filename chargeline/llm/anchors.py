"""Anchors that equal passages of a fixed length have in common.

Every window of ``length`` bytes is assigned to the run of ``GRAM`` bytes in it with the
smallest hash.  Equal windows have equal anchors, wherever they stand, so repeated
windows can be looked for among the windows of one anchor at a time.
"""

from __future__ import annotations

import numpy as np

from chargeline.llm.shingles import blocks, mixed

GRAM = 20

_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for every run of ``GRAM`` bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n = max(0, len(data) - GRAM + 1)
    return mixed(words[:n] * _FACTORS[0] + mixed(words[8:n + 8] * _FACTORS[1] + words[GRAM - 8:n + GRAM - 8] * _FACTORS[2]))


def anchored_windows(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor, within texts that stand in a row
    in ``data``: the anchor's hash, and the first and last window start of each run."""
    found = [(np.empty(0, np.int64),) * 3]
    for a, b in blocks(offsets):
        own = offsets[a:b + 1] - offsets[a]
        hashes = gram_hashes(data[offsets[a]:offsets[b]])
        width = length - GRAM + 1
        if len(hashes) < width:
            continue
        least, span = hashes, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:len(hashes) - width + 1], least[width - span:])
        begins = np.concatenate([[True], least[1:] != least[:-1]])
        begins[own[own < len(begins)]] = True
        first = np.flatnonzero(begins)
        ends = own[np.searchsorted(own, first, "right")]
        last = np.minimum(np.append(first[1:], len(least)) - 1, ends - length)
        whole = last >= first
        found.append((least[first[whole]].view(np.int64), first[whole] + offsets[a], last[whole] + offsets[a]))
    return tuple(np.concatenate(column) for column in zip(*found))
