"""Suffix arrays by two-stage sorting, with numpy.

Only suffixes that are smaller than their successors are sorted directly. All
others follow from them: going through the array bucket by bucket in the order
of first bytes, the suffix that starts one byte before a placed one takes the
next free place of its own bucket.

Suffixes are ordered by their first ``depth`` bytes; those that agree on these,
or are shorter, may come in any order among themselves. A text ends with 0xFF,
and holds this byte only between parts that are not to be compared across.
"""

from __future__ import annotations

import numpy as np


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; 0xFF follows the end."""
    padded = np.r_[text, np.full(8, 255, np.uint8)].astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | padded[k : k + len(text)]
    return out


def at(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """``words`` at ``positions``, all ones beyond the end."""
    return np.where(positions < len(words), words[np.minimum(positions, len(words) - 1)], np.uint64(2**64 - 1))


def smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later; the last one is not."""
    rises = np.r_[text[:-1] < text[1:], False]
    decided = np.flatnonzero(np.r_[text[:-1] != text[1:], True])
    return rises[decided[np.searchsorted(decided, np.arange(len(text)))]]


def sort_directly(words: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """``positions`` in the order of the ``depth`` bytes that start there.

    Each round looks eight bytes further, and only at suffixes that are still tied.
    """
    keys = words[positions]
    order = np.argsort(keys, kind="stable")
    positions, keys = positions[order], keys[order]
    group = np.cumsum(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else keys
    for skip in range(8, depth, 8):
        same = np.r_[False, group[1:] == group[:-1]]
        tied = np.flatnonzero(same | np.r_[same[1:], False])
        if not len(tied):
            break
        keys = at(words, positions[tied] + skip)
        order = np.lexsort((keys, group[tied]))
        positions[tied], keys = positions[tied][order], keys[order]
        differs = np.ones(len(positions), bool)
        differs[1:] = group[1:] != group[:-1]
        differs[tied[1:]] |= keys[1:] != keys[:-1]
        group = np.cumsum(differs)
    return positions


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (bytes as uint8) in sorted order."""
    if not len(text):
        return np.zeros(0, np.int64)
    small = smaller_than_successor(text)
    direct = sort_directly(eight_bytes(text), np.flatnonzero(small), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    buckets[text[-1]].append(np.array([len(text) - 1]))
    out = []

    def place(part: np.ndarray) -> None:
        out.append(part)
        before = part[part > 0] - 1
        before = before[~small[before]]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        values, starts = np.unique(text[before], return_index=True)
        for byte, induced in zip(values.tolist(), np.split(before, starts[1:])):
            buckets[byte].append(induced)

    for byte in range(256):
        for part in buckets[byte]:  # grows while runs of the same byte are placed
            place(part)
        place(direct[bounds[byte] : bounds[byte + 1]])
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` and the one before it, ``depth`` at most."""
    words = eight_bytes(text)
    lengths = np.zeros(len(order), np.int64)
    open_ = np.arange(1, len(order))
    for skip in range(0, depth, 8):
        differ = at(words, order[open_] + skip) ^ at(words, order[open_ - 1] + skip)
        for k in range(1, 9):
            lengths[open_] += differ >> np.uint64(64 - 8 * k) == 0
        open_ = open_[differ == 0]
    return np.minimum(lengths, depth)
