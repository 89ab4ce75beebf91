"""Token files compressed with a grammar, readable at any document.

Documents are sorted by id and cut into shards. In each shard, the most
frequent pairs of neighbouring ids are replaced by new symbols, again and
again until none is frequent (Re-Pair); pairs that share no symbol are
replaced in the same pass. A
file row holds the rules, the length that every symbol expands to, the
remaining symbols and where each document starts among them. Expansion
lengths make it possible to decode one document, or a range of ids inside it,
without touching the rest.

Pairs never cross documents. A NULL text is an empty one: its only id is the
end id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import BATCH_BYTES, slices
from orderlake.llm.tokenization import load
from orderlake.sources import files

#: A pair is replaced if it occurs at least so often in a shard.
MIN_COUNT = 8
BUCKET_BITS = 20
BUCKET_FACTOR = np.int64(-0x61C8864680B583EB)
FILE_FIELDS = (
    "shard int, part int, doc_ids array<long>, n_ids array<long>, starts array<long>, first_rule int, "
    "left binary, right binary, expansion binary, symbols binary"
)


def bucket_of(pairs: np.ndarray) -> np.ndarray:
    """A hash bucket for each pair."""
    return ((pairs * BUCKET_FACTOR).view(np.uint64) >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def compress(ids: np.ndarray, owner: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(left, right, symbols, owner): rule k replaces a pair by the symbol ``first_rule + k``.

    ``owner`` numbers the document of each id; the returned one does so for
    the remaining symbols.
    """
    n = len(ids)
    # Symbols keep their places. Each one knows the places before and after it in its document; ``n`` is none.
    symbols, left, right = ids.astype(np.int64), [], []
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    first = np.flatnonzero(owner[1:] != owner[:-1]) + 1
    after[first - 1] = before[first] = n
    before[:1] = n
    kept, rules = np.ones(n, bool), 0
    where = np.flatnonzero(after[:n] < n)
    while len(where):
        pairs = symbols[where] << 32 | symbols[after[where]]
        bucket = bucket_of(pairs)
        # Only pairs in well-filled hash buckets can be frequent.
        filled = (np.bincount(bucket, minlength=1 << BUCKET_BITS) >= MIN_COUNT)[bucket]
        where, pairs, bucket = where[filled], pairs[filled], bucket[filled]
        distinct, counts = np.unique(pairs, return_counts=True)
        frequent = distinct[counts >= MIN_COUNT][np.argsort(-counts[counts >= MIN_COUNT], kind="stable")]
        # A symbol may serve one side only in a pass, so that different chosen pairs cannot overlap.
        side: dict[int, int] = {}
        chosen = []
        for k, (a, b) in enumerate(zip((frequent >> 32).tolist(), (frequent & 0xFFFFFFFF).tolist())):
            if a == b and a not in side:
                side[a] = 3
                chosen.append(k)
            elif a != b and side.get(a, 1) == 1 and side.get(b, 2) == 2:
                side[a], side[b] = 1, 2
                chosen.append(k)
        if not chosen:
            break
        # Each bucket finds one chosen pair, the most frequent; another one waits for the next pass.
        replaced = frequent[chosen]
        _, alone = np.unique(bucket_of(replaced), return_index=True)
        replaced = replaced[np.sort(alone)]
        found = np.full(1 << BUCKET_BITS, -2, np.int32)
        found[bucket_of(frequent)] = -1
        found[bucket_of(replaced)] = np.arange(len(replaced))
        rule = found[bucket]
        hit = (rule >= 0) & (replaced[rule] == pairs)
        hits, again, rule = where[hit], where[rule > -2], rule[hit]
        # In a run of one symbol, every other pair is replaced.
        number = np.arange(len(hits))
        run = np.maximum.accumulate(np.where(np.r_[True, hits[1:] != after[hits[:-1]]], number, 0))
        single = (number - run) % 2 == 0
        hits, rule = hits[single], rule[single]
        symbols[hits] = first_rule + rules + rule
        gone = after[hits]
        kept[gone] = False
        after[hits] = after[gone]
        before[after[gone]] = hits
        left.append(replaced >> 32)
        right.append(replaced & 0xFFFFFFFF)
        rules += len(replaced)
        # No replacement brings two earlier symbols together, so only frequent pairs and those
        # of the new symbols can be frequent in the next pass.
        near = np.zeros(n + 1, bool)
        near[again] = near[hits] = near[before[hits]] = True
        where = np.flatnonzero(near[:n] & kept)
        where = where[after[where] < n]
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return join(left), join(right), symbols[kept], owner[kept]


def expansion_lengths(left: np.ndarray, right: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths = np.ones(len(left), np.int64)
    for k, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        lengths[k] = (lengths[a - first_rule] if a >= first_rule else 1) + (lengths[b - first_rule] if b >= first_rule else 1)
    return lengths


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (ruled := symbols >= first_rule).any():
        where = np.cumsum(ruled + 1) - 1
        out = np.empty(where[-1] + 1, symbols.dtype)
        out[where] = symbols
        rule = symbols[ruled] - first_rule
        out[where[ruled] - 1], out[where[ruled]] = left[rule], right[rule]
        symbols = out
    return symbols


class Block:
    """One row of a token file."""

    def __init__(self, row: dict):
        self.first_rule, self.n_ids = row["first_rule"], row["n_ids"]
        self.left, self.right, self.expansion, self.symbols = (
            np.frombuffer(row[c], np.uint32).astype(np.int64) for c in ("left", "right", "expansion", "symbols")
        )
        self.starts = [*row["starts"], len(self.symbols)]

    def documents(self) -> list[np.ndarray]:
        """The ids of all documents. Every rule is expanded once and then copied to where its symbol stands."""
        rules = expand(np.arange(len(self.left)) + self.first_rule, self.left, self.right, self.first_rule)
        ruled = np.flatnonzero(self.symbols >= self.first_rule)
        rule = self.symbols[ruled] - self.first_rule
        starts, sizes = len(rules) + np.arange(len(self.symbols)), np.ones(len(self.symbols), np.int64)
        starts[ruled], sizes[ruled] = (np.cumsum(self.expansion) - self.expansion)[rule], self.expansion[rule]
        ends = np.cumsum(sizes)
        place = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])
        ids = np.r_[rules, self.symbols].astype(np.uint32)[place]
        return [ids[a:b] for a, b in pairwise([0, *np.cumsum(self.n_ids).tolist()])]

    def document(self, k: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids ``first`` up to ``last`` of document ``k``, expanding only the symbols that cover them."""
        symbols = self.symbols[self.starts[k] : self.starts[k + 1]]
        if first == 0 and last is None:
            return expand(symbols, self.left, self.right, self.first_rule).astype(np.uint32)
        ruled = symbols >= self.first_rule
        lengths = np.ones(len(symbols), np.int64)
        lengths[ruled] = self.expansion[symbols[ruled] - self.first_rule]
        ends = np.cumsum(lengths)
        last = int(ends[-1]) if last is None else last
        a, b = np.searchsorted(ends, first, "right"), np.searchsorted(ends, last, "left") + 1
        before = int(ends[a - 1]) if a else 0
        return expand(symbols[a:b], self.left, self.right, self.first_rule).astype(np.uint32)[first - before : last - before]


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int, vocabulary: int) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them to ``path`` in ascending order of id.

    Each row of the files is a block of a few megabytes of text with its own
    rules, so the memory of a task does not depend on the size of a shard.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, part = load(tokenizer, True), 0
        for whole in batches:
            for batch in slices(whole, "text", BATCH_BYTES):
                if not batch.num_rows:
                    continue
                ids, n_ids = memory.encode_words(batch.column(1), end_id)
                owner = np.repeat(np.arange(len(n_ids)), n_ids)
                left, right, symbols, owner = compress(ids, owner, vocabulary)
                starts = np.searchsorted(owner, np.arange(len(n_ids)))
                packed = [x.astype(np.uint32).tobytes() for x in (left, right, expansion_lengths(left, right, vocabulary), symbols)]
                row = [batch.column(2)[0].as_py(), part, batch.column(0).to_pylist(), n_ids, starts, vocabulary, *packed]
                part += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(row, types)], [f.split()[0] for f in FILE_FIELDS.split(", ")]
                )

    many = pa.list_(pa.int64())
    types = [pa.int32(), pa.int32(), many, many, many, pa.int32(), *[pa.binary()] * 4]
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("shard", F.spark_partition_id())
    )
    ordered.mapInArrow(encode, FILE_FIELDS).write.parquet(path)


def read(spark, path: str, digest=None, fields: str = "ids array<int>") -> DataFrame:
    """One row per document of the files at ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``fields``.

    ``start`` counts the ids of all documents before it. ``digest`` turns the
    decoded ids of a document into the value of ``fields`` (default: the ids).
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.select("shard", "part", F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))  # one row per file
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = shards.select("shard", earlier(Window.orderBy("shard")).alias("_shard_start"))
    parts = sizes.select("shard", "part", earlier(Window.partitionBy("shard").orderBy("part")).alias("_part_start"))
    starts = parts.join(firsts, "shard").select("shard", "part", (F.col("_part_start") + F.col("_shard_start")).alias("_start"))
    name, kind = fields.split(maxsplit=1)
    value = digest or (lambda ids: ids.view(np.int32))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                inside = np.cumsum([0, *row["n_ids"]])[:-1]
                values = [value(ids) for ids in block.documents()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(values), pa.int32()), pa.array([row["part"]] * len(values), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()), pa.array(inside, pa.int64()),
                        pa.array(row["n_ids"], pa.int64()), pa.array(values),
                    ],
                    ["shard", "part", "doc_id", "inside", "n_tokens", name],
                )

    decoded = blocks.mapInArrow(decode, f"shard int, part int, doc_id long, inside long, n_tokens long, {fields}")
    return decoded.join(starts, ["shard", "part"]).select(
        "doc_id", (F.col("_start") + F.col("inside")).alias("start"), "n_tokens", name
    )


def new_path(docs: DataFrame) -> str:
    """A fresh folder for token files in the session's shared scratch folder."""
    return files.scratch_dir(docs.sparkSession, "token-files")
