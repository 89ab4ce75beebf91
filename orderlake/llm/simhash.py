"""SimHash near-duplicates by bit-sliced comparison.

``fingerprints`` gives each text 64 bits: a bit is set if it is set in over
half of the hashes of the text's word shingles. Texts are near-duplicates if
their fingerprints differ in at most ``radius`` bits.

Fingerprints within three bits of each other agree on at least three of six
bit groups, so distinct fingerprints are sorted once for each choice of three
groups and compared only within runs that agree on them. A run is stored as
64 bit planes, with one bit for each fingerprint. Shifting the planes by one place
more each time compares every fingerprint with a later one, 64 pairs to a
machine word: carry-save counters add up the differing planes, and words in
which every pair is beyond the radius are abandoned. Runs that have become
one component are dropped, so large groups of copies need few shifts.

A text without words has fingerprint zero and is linked like any other.
NULL ids keep their row; they join a component but never name it, unless no
row of it has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.components import components
from orderlake.llm.batches import add_columns, frees_memory
from orderlake.sources.scratch import stored

HASH_SEED = 42
#: First bit and width of the groups; fingerprints within three bits agree on three of them.
BIT_GROUPS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
MAX_RADIUS = 3


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of one text; A to Z are lower-cased, words end at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64, len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with ``fingerprint`` as a long holding the 64 bits."""

    def run(texts: list) -> list:
        values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return [pa.array(values.view(np.int64))]

    return add_columns(docs, "fingerprint long", lambda: run, text, keep)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows of packed bits: bit i of row b is bit b of value i. One zero word ends each row."""
    words = len(values) // 64 + 2
    padded = np.zeros(words * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def shifted(planes: np.ndarray, lag: int) -> np.ndarray:
    """The planes of the values ``lag`` places later."""
    words, bits = divmod(lag, 64)
    out = np.zeros_like(planes)
    out[:, : planes.shape[1] - words] = planes[:, words:]
    if bits:
        out >>= np.uint64(bits)
        out[:, : planes.shape[1] - words - 1] |= planes[:, words + 1 :] << np.uint64(64 - bits)
    return out


def within_radius(planes: np.ndarray, later: np.ndarray, radius: int) -> np.ndarray:
    """Packed bits: whether value i differs from the later one in at most ``radius`` (0 to 3) bits."""
    found = np.zeros(planes.shape[1], np.uint64)
    at = np.arange(planes.shape[1])
    ones, twos, over = (np.zeros(len(at), np.uint64) for _ in range(3))
    for b in range(64):
        differ = planes[b, at] ^ later[b, at]
        carry = ones & differ
        ones ^= differ
        over |= twos & carry
        twos ^= carry
        if b % 16 == 15:
            open_ = ~over != 0
            if not open_.all():
                at, ones, twos, over = at[open_], ones[open_], twos[open_], over[open_]
                if not len(at):
                    return found
    beyond = {3: over, 2: over | (ones & twos), 1: over | twos, 0: over | twos | ones}[radius]
    found[at] = ~beyond
    return found


def links_in_runs(values: np.ndarray, runs: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of a spanning forest of the near pairs inside each run.

    ``runs`` numbers the run of each value and never falls.
    """
    parent = np.arange(len(values))
    left, right = [], []
    active = np.arange(len(values))
    lag = refresh = 1
    planes = None
    while True:
        if lag == refresh:  # leave out runs that are done, each time the lag doubles
            if len(active):
                _, first, size = np.unique(runs[active], return_index=True, return_counts=True)
                roots = parent[active]
                joined = np.minimum.reduceat(roots, first) == np.maximum.reduceat(roots, first)
                longest = size[(size > lag) & ~joined].max(initial=0)
                active = active[np.repeat((size > lag) & ~joined, size)]
            if not len(active):
                break
            refresh = min(2 * lag, int(longest))
            planes = bit_planes(values[active])
        near = within_radius(planes, shifted(planes, lag), radius)
        i = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little")[: max(0, len(active) - lag)])
        i, j = active[i], active[i + lag]
        fresh = (runs[i] == runs[j]) & (parent[i] != parent[j])
        for a, b in zip(i[fresh].tolist(), j[fresh].tolist()):
            ra, rb = a, b
            while parent[ra] != ra:
                ra = parent[ra]
            while parent[rb] != rb:
                rb = parent[rb]
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
                left.append(a)
                right.append(b)
        if fresh.any():
            while not np.array_equal(up := parent[parent], parent):
                parent = up
        lag += 1
    return np.array(left, np.int64), np.array(right, np.int64)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the ``node`` values of fingerprints at most ``radius`` bits apart.

    ``prints`` holds distinct fingerprints. The links connect exactly the
    fingerprints that all near pairs connect.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the bit groups serve radii from 0 to {MAX_RADIUS}")
    masks = [
        sum(((1 << width) - 1) << first for first, width in chosen) for chosen in combinations(BIT_GROUPS, 3)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(
        F.array(*[F.struct(F.lit(k).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("v")) for k, m in enumerate(signed)])
    )
    keyed = prints.select("node", "fingerprint", keys.alias("key")).select("node", "fingerprint", "key.k", "key.v")
    sorted_runs = keyed.repartition("k", "v").sortWithinPartitions("k", "v")

    @frees_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.r_[True, (rows[1:, 2:] != rows[:-1, 2:]).any(axis=1)]
            i, j = links_in_runs(rows[:, 1].view(np.uint64), np.cumsum(starts), radius)
            return pa.RecordBatch.from_arrays([pa.array(rows[i, 0]), pa.array(rows[j, 0])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            last = (new[:, 2:] == new[-1, 2:]).all(axis=1)
            ends = len(new) - int(np.argmin(last[::-1])) if not last.all() else 0
            if ends or (held and (held[-1][-1, 2:] != new[0, 2:]).any()):
                yield flush(np.ascontiguousarray(np.concatenate([*held, new[:ends]]).T).T)
                held = []
            held.append(new[ends:])
        if held:
            yield flush(np.ascontiguousarray(np.concatenate(held).T).T)

    return sorted_runs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: ``doc_id``) of every row with its fingerprint and component.

    ``component_id`` is the smallest ``doc_id`` in the component that links of
    at most ``radius`` differing bits form; ``component`` is the smallest
    fingerprint in it.
    """
    keep = keep or ["doc_id"]
    prints = stored(fingerprints(docs, shingle_words, keep=keep), "simhash")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "simhash-nodes")
    linked = components(near_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), radius))
    named = nodes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    classes = named.select("fingerprint", "component").join(smallest, "component")
    return prints.join(classes, "fingerprint").select(*keep, "fingerprint", "component_id", "component")


def keep_one_of_each(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """The row with the smallest id of each component of near-duplicates.

    Rows are known by id and text, so that repeated rows count once and
    different texts under one id are judged apart.
    """
    content = F.xxhash64(F.coalesce("text", F.lit("")))
    known = near_duplicates(
        docs.select("doc_id", "text", content.alias("content")), shingle_words, radius, ["doc_id", "content"]
    )
    first = known.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "content")).alias("r"))
    chosen = first.select(F.coalesce("r.doc_id", F.lit(-(1 << 63))).alias("_id"), F.col("r.content").alias("_content"))
    rows = docs.withColumns({"_id": F.coalesce("doc_id", F.lit(-(1 << 63))), "_content": content})
    repeats = Window.partitionBy("_id", "_content").orderBy(F.lit(0))
    return (
        rows.join(chosen, ["_id", "_content"], "left_semi")
        .withColumn("_copy", F.row_number().over(repeats))
        .where("_copy = 1")
        .select(*docs.columns)
    )


def hexadecimal(fingerprint_column: str = "fingerprint"):
    """The 64 bits as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint_column)), 16, "0")
