"""Asking all documents whether a string occurs elsewhere, in a compact form.

Documents are dealt to blocks of a few megabytes by their id and text, so that
many rows without an id, or with the same one, do not meet in one. A block sends
the hash of each distinct string once, with the smallest id that holds it
there, packed into one row for each shard of the hash range. A shard answers
with one or two bits per hash. However many documents share a string, a shard gets it
at most once per block, and the texts are shuffled only once: every step reads
the same exchange.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text characters of a block, and blocks of a partition.
BLOCK_CHARS = 2_000_000
BLOCKS_PER_TASK = 8
#: Hashes that a shard should get.
SHARD_HASHES = 2_000_000
ASKED = "_shard int, _block int, hashes binary, docs binary"
ANSWERED = "_shard int, _block int, bits binary, crowded binary"

MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


class Blocks:
    """``docs`` with ``_key`` (the id, NULL first) and ``_block``, dealt to tasks by block."""

    def __init__(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id"):
        self.chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
        self.count = self.chars // BLOCK_CHARS + 1
        self.tasks = self.count // BLOCKS_PER_TASK + 1
        key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
        block = F.pmod(F.xxhash64(key, F.col(text)), F.lit(self.count)).cast("int")
        self.texts = docs.withColumns({"_key": key, "_block": block}).repartition(self.tasks, "_block")

    def shards(self, expected_hashes: int) -> int:
        return expected_hashes // SHARD_HASHES + 1


class Question:
    """The distinct hashes of a block in the order in which they are sent.

    ``hashes`` and ``keys`` belong to the strings of the block; strings of one
    hash are asked about once, for the smallest key. Shards are numbered from
    ``first_shard``, so that the answers to two questions can be told apart.
    """

    def __init__(self, hashes: np.ndarray, keys: np.ndarray, shards: int, first_shard: int = 0):
        order = np.lexsort((keys, hashes))
        new = np.r_[True, hashes[order][1:] != hashes[order][:-1]] if len(order) else np.zeros(0, bool)
        first = order[new]
        shard = (hashes[first] % np.uint64(shards)).astype(np.int64) + first_shard
        # Sorted by key inside a shard: equal neighbours compress well.
        sent = np.lexsort((keys[first], shard))
        self.hashes, self.keys, self.shard = hashes[first][sent], keys[first][sent], shard[sent]
        place = np.empty(len(first), np.int64)
        place[sent] = np.arange(len(first))
        self.of = np.empty(len(order), np.int64)  # from a string to the place of its hash
        self.of[order] = place[np.cumsum(new) - 1]
        self.repeated = np.bincount(self.of, minlength=len(first)) > 1
        self.bounds = np.flatnonzero(np.r_[True, self.shard[1:] != self.shard[:-1], True]) if len(first) else np.zeros(1, np.int64)

    def rows(self, block: int) -> pa.Table:
        spans = list(zip(self.bounds[:-1], self.bounds[1:]))
        return pa.table(
            {
                "_shard": pa.array([int(self.shard[a]) for a, _ in spans], pa.int32()),
                "_block": pa.array([block] * len(spans), pa.int32()),
                "hashes": pa.array([self.hashes[a:b].tobytes() for a, b in spans], pa.binary()),
                "docs": pa.array([self.keys[a:b].tobytes() for a, b in spans], pa.binary()),
            }
        )

    def answers(self, answered: pa.Table, column: str = "bits") -> np.ndarray:
        """The bit of each distinct hash, from the rows that the shards sent back."""
        bits = dict(zip(answered.column("_shard").to_pylist(), answered.column(column).to_pylist()))
        out = np.zeros(len(self.hashes), bool)
        for a, b in zip(self.bounds[:-1], self.bounds[1:]):
            out[a:b] = np.unpackbits(np.frombuffer(bits[int(self.shard[a])], np.uint8), count=b - a)
        return out


def answer(asked: DataFrame, crowd: int = 0) -> DataFrame:
    """One bit per asked hash: whether a smaller id holds it too.

    With ``crowd``, blocks send a number with each hash in place of an id. The
    bit then says whether any other block holds the hash, and a second one,
    ``crowded``, whether the numbers of all blocks add up to ``crowd``.
    """

    def shard(table: pa.Table) -> pa.Table:
        parts = table.column("hashes").to_pylist()
        hashes = np.frombuffer(b"".join(parts), np.uint64)
        keys = np.frombuffer(b"".join(table.column("docs").to_pylist()), np.int64)
        order = np.lexsort((keys, hashes))
        new = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
        group = np.cumsum(new) - 1
        found, crowded = np.empty(len(hashes), bool), np.zeros(len(hashes), bool)
        if crowd:
            found[order] = (np.bincount(group) > 1)[group]
            crowded[order] = (np.bincount(group, keys[order]) >= crowd)[group]
        else:
            found[order] = keys[order] > keys[order][new][group]
        ends = np.cumsum([len(p) // 8 for p in parts])
        pack = lambda bits: pa.array([np.packbits(x).tobytes() for x in np.split(bits, ends[:-1])], pa.binary())
        return pa.table(
            {"_shard": table.column("_shard"), "_block": table.column("_block"), "bits": pack(found), "crowded": pack(crowded)}
        )

    return asked.groupBy("_shard").applyInArrow(shard, ANSWERED)


def ask(blocks: Blocks, question: Callable[[pa.Table], Question]) -> DataFrame:
    """The rows that all blocks send."""
    return blocks.texts.groupBy("_block").applyInArrow(
        lambda table: question(table).rows(table.column("_block")[0].as_py()), ASKED
    )
