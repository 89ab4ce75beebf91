"""Byte-level BPE encoding and decoding with numpy.

A text is split by a pattern, and each piece is merged on its own: the pair
of neighbours whose union has the lowest rank is joined, leftmost first,
until no pair is in the vocabulary. Pieces of similar length form the rows of
a padded matrix, and every round does one merge in every row at once:

* ranks of neighbour pairs come from a hash table held in arrays;
* each row joins its leftmost pair of lowest rank;
* the joined column is squeezed out and finished rows leave the matrix.

Each distinct piece is merged once and remembered (up to ``CACHED_PIECES``).
Pieces over ``LONGEST_ROW`` bytes are merged alone with a heap, by the same
rule. A NULL text is an empty one and has no ids.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from orderlake.llm.batches import add_columns

#: How texts are split into pieces that merge separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 400_000
LONGEST_ROW = 512
NO_PAIR = np.int32(2**31 - 1)
PADDING = np.int32(-1)


class PairTable:
    """Ranks of id pairs in an open-addressing hash table with vectorised lookup."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (2 * len(pairs)).bit_length())
        keys = np.array([(a << 32) | b for a, b in pairs], np.uint64)
        ranks = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.keys = np.full(1 << self.bits, np.uint64(2**64 - 1), np.uint64)
        self.ranks = np.full(1 << self.bits, NO_PAIR, np.int32)
        self.probes = 0
        waiting, slots = np.arange(len(keys)), self._slot(keys)
        while len(waiting):
            free = self.keys[slots] == np.uint64(2**64 - 1)
            _, first = np.unique(np.where(free, slots, -1), return_index=True)
            first = first[free[first]]
            self.keys[slots[first]] = keys[waiting[first]]
            self.ranks[slots[first]] = ranks[waiting[first]]
            left = np.ones(len(waiting), bool)
            left[first] = False
            waiting, slots = waiting[left], (slots[left] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NO_PAIR`` where it is in no token or touches padding."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | (right.astype(np.uint64) & np.uint64(0xFFFFFFFF))
        shape, keys = keys.shape, keys.ravel()
        slots = self._slot(keys)
        held = self.keys[slots]
        out = np.where(held == keys, self.ranks[slots], NO_PAIR)
        open_ = np.flatnonzero((held != keys) & (held != np.uint64(2**64 - 1)))
        for _ in range(self.probes):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slots[open_]]
            match = held == keys[open_]
            out[open_[match]] = self.ranks[slots[open_[match]]]
            open_ = open_[~match & (held != np.uint64(2**64 - 1))]
        return out.reshape(shape)


class ByteBPE:
    """Encoder and decoder of one vocabulary, given as token bytes to rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = {
            (ranks[token[:i]], ranks[token[i:]]): rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.table = PairTable(self.pairs)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list) -> list[np.ndarray]:
        """The ids of each text."""
        pieces = [self.split(t or "") for t in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = list({p for row in pieces for p in row}.difference(self.known))
        self.known.update(zip(new, self._merge_all([p.encode() for p in new])))
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, row)), np.int32) for row in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as the bytes of an int32 array."""
        out: list = [None] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > LONGEST_ROW:
                out[i] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) + 3) // 4, []).append(i)
        for width, rows in buckets.items():
            step = max(1, (1 << 18) // (4 * width))
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                for i, ids in zip(part, self._merge_rows([pieces[i] for i in part], 4 * width)):
                    out[i] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < lengths[:, None], self.byte_ids[raw], PADDING)
        ranks = self.table.lookup(ids[:, :-1], ids[:, 1:])
        rows, out = np.arange(len(pieces)), [b""] * len(pieces)
        while True:
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            done = best == NO_PAIR
            for r, line, n in zip(rows[done], ids[done], lengths[done]):
                out[r] = line[:n].tobytes()
            if done.all():
                return out
            rows, ids, ranks, lengths, at, best = (x[~done] for x in (rows, ids, ranks, lengths, at, best))
            n, width = ids.shape
            line = np.arange(n)
            ids[line, at] = best
            keep = np.ones((n, width), bool)
            keep[line, at + 1] = False
            ids = ids[keep].reshape(n, width - 1)
            keep = np.ones((n, width - 1), bool)
            keep[line, at] = False
            ranks = ranks[keep].reshape(n, width - 2)
            lengths = lengths - 1
            before, after = at > 0, at < width - 2
            ranks[line[before], at[before] - 1] = self.table.lookup(
                ids[line[before], at[before] - 1], ids[line[before], at[before]]
            )
            ranks[line[after], at[after]] = self.table.lookup(
                ids[line[after], at[after]], ids[line[after], at[after] + 1]
            )

    def _merge_long(self, piece: bytes) -> bytes:
        """One long piece: a heap of (rank, position) over a linked list of ids."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair = self.pairs.get
        heap = [(r, i) for i in range(n - 1) if (r := pair((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or pair((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
                if (r := pair((rank, ids[after[j]]))) is not None:
                    heapq.heappush(heap, (r, i))
            if before[i] >= 0 and (r := pair((ids[before[i]], rank))) is not None:
                heapq.heappush(heap, (r, before[i]))
        return np.array([x for x in ids if x >= 0], np.int32).tobytes()


@lru_cache(maxsize=2)
def load(path: str) -> ByteBPE:
    """The vocabulary of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return ByteBPE({base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())})


def encode(docs: DataFrame, ranks_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with ``ids``, the ids of the whole text."""
    return add_columns(docs, "ids array<int>", lambda: lambda texts: [load(ranks_path).encode(texts)], text, keep)
