"""Removing byte strings that occur earlier in the corpus, by suffix arrays.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier
(in a document with a smaller id, or before it in the same one) is removed.
Strings never cross documents and are judged on the texts as they came.

No suffix array of the whole corpus fits a machine, so equal strings are
brought together first. Each string is known by the rarest-looking
``GRAM`` bytes in it (those with the smallest hash). Neighbouring strings share
them, so a text falls into overlapping fragments, and equal strings always lie
in fragments of the same gram:

1. all blocks ask whether their grams occur anywhere else; the rest, most of a
   corpus, needs no further work;
2. a line that many documents share lies in other surroundings in each, which
   makes as many different fragments of one gram. Where a gram has ``CROWD`` of
   them, the blocks ask about the strings themselves, and each recurring one
   becomes a fragment of its own, known by its own hash;
3. fragments with recurring grams go to the shard of their gram, equal ones of
   a block only once. The shard compares whole fragments, and where fragments
   of a gram differ, sorts their suffixes; suffixes with a common prefix of
   ``LENGTH`` bytes are occurrences of one string, of which the earliest stays;
4. the blocks get back the spans to remove.

A NULL text is an empty one. Rows that share an id count as parts of one
document, in any order; a NULL id comes before all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.exchange import ASKED, Blocks, Question, answer, ask, mix
from orderlake.llm.repeated_phrases import BYTE_FACTOR, powers
from orderlake.llm.suffix_sorting import common_prefixes, suffix_array

LENGTH = 100
GRAM = 32
#: Different fragments of a gram, added up over the blocks, that are too many for one shard.
CROWD = 4_096
#: Follows each text; no UTF-8 text holds this byte.
END = b"\xff"
FRAGMENTS = "_shard int, _block int, texts binary, grams binary, keys binary, places binary, sure binary"
SPANS = "_block int, spans binary"


def laid_out(table: pa.Table, text: str) -> tuple[pa.Table, list[bytes], np.ndarray]:
    """A block's rows in the order of their places, their texts as bytes, and where each starts.

    A shuffle may hand the rows of a block to each step in another order, but
    places found in one step are used in the next.
    """
    table = table.sort_by([("_key", "ascending"), (text, "ascending")])
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in table.column(text).to_pylist()]
    return table, raw, np.cumsum([0, *[len(r) + 1 for r in raw]])


class Fragments:
    """The fragments of a block: first string, number of strings, gram hash and document of each."""

    def __init__(self, table: pa.Table, text: str):
        table, self.raw, self.offsets = laid_out(table, text)
        self.keys = table.column("_key").to_numpy()
        self.joined = END.join([*self.raw, b""])
        self.first = self.count = self.doc = np.zeros(0, np.int64)
        self.grams = self.sums = self.down = np.zeros(0, np.uint64)
        data = np.frombuffer(self.joined, np.uint8)
        n = len(data) - LENGTH + 1
        if n <= 0:
            return
        self.sums = sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BYTE_FACTOR, len(data)))]
        self.down = down = powers(pow(BYTE_FACTOR, -1, 1 << 64), len(data) - GRAM + 1)
        hashes = mix((sums[GRAM:] - sums[:-GRAM]) * down)
        # The smallest hash of each string, and where it is: leftmost, if hashes agree.
        best = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        width, grams = 1, LENGTH - GRAM + 1
        while 2 * width <= grams:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        best = np.minimum(best[:n], best[grams - width : grams - width + n])
        anchor = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
        ends = self.offsets[1:] - 1
        doc = np.repeat(np.arange(len(self.raw)), np.diff(self.offsets))[:n]
        inside = np.arange(n) + LENGTH <= ends[doc]
        new = inside & np.r_[True, (anchor[1:] != anchor[:-1]) | ~inside[:-1]]
        self.first = np.flatnonzero(new)
        self.count = np.diff(np.r_[np.cumsum(inside)[self.first] - 1, inside.sum()])
        self.grams, self.doc = hashes[anchor[self.first]], doc[self.first]

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * self.down[starts])

    def question(self, shards: int) -> Question:
        """Asks about each gram, with the number of its different fragments."""
        asked = Question(self.grams, np.zeros(len(self.grams), np.int64), shards)
        bodies = self.hashes(self.first, self.count + LENGTH - 1)
        order = np.lexsort((bodies, asked.of))
        gram, bodies = asked.of[order], bodies[order]
        new = np.r_[True, (gram[1:] != gram[:-1]) | (bodies[1:] != bodies[:-1])][: len(gram)]
        asked.keys = np.bincount(gram[new], minlength=len(asked.hashes))
        return asked

    def strings(self, chosen: np.ndarray, shards: int) -> tuple[np.ndarray, Question]:
        """The first bytes of all strings in the chosen fragments, and the question about them."""
        first, count = self.first[chosen], self.count[chosen]
        starts = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return starts, Question(self.hashes(starts, LENGTH), np.zeros(len(starts), np.int64), shards, first_shard=shards)

    def keep(self, chosen: np.ndarray, strings: np.ndarray) -> None:
        """Keep the chosen fragments, and make one of each string that starts at ``strings``."""
        self.first = np.r_[self.first[chosen], strings]
        self.count = np.r_[self.count[chosen], np.ones(len(strings), np.int64)]
        self.grams = np.r_[self.grams[chosen], self.hashes(strings, LENGTH)]
        self.doc = np.r_[self.doc[chosen], np.searchsorted(self.offsets, strings, "right") - 1]

    def rows(self, block: int, shards: int) -> pa.Table:
        """The fragments, packed for their shards; equal ones are sent once, for the earliest."""
        chosen = np.lexsort((self.first, self.keys[self.doc]))
        seen: set[bytes] = set()
        sent: dict[int, list[tuple[int, bytes]]] = {}
        sure = []
        starts, counts = self.first[chosen].tolist(), self.count[chosen].tolist()
        targets = (self.grams[chosen] % np.uint64(shards)).astype(np.int64).tolist()
        for k, start, count, shard in zip(chosen.tolist(), starts, counts, targets):
            body = self.joined[start : start + count + LENGTH - 1]
            if body in seen:
                sure += (start, count)
            else:
                seen.add(body)
                sent.setdefault(shard, []).append((k, body))
        if sure:
            sent.setdefault(block % shards, [])
        out: dict[str, list] = {name.split()[0]: [] for name in FRAGMENTS.split(", ")}
        for shard, fragments in sent.items():
            own = np.array([k for k, _ in fragments], np.int64)
            out["_shard"].append(shard)
            out["_block"].append(block)
            out["texts"].append(b"".join(body + END for _, body in fragments))
            out["grams"].append(self.grams[own].tobytes())
            out["keys"].append(self.keys[self.doc[own]].tobytes())
            out["places"].append(self.first[own].tobytes())
            out["sure"].append(np.array(sure if shard == block % shards else [], np.int64).tobytes())
        types = [pa.int32(), pa.int32(), *[pa.binary()] * 5]
        return pa.table([pa.array(v, t) for v, t in zip(out.values(), types)], names=list(out))


def earlier_elsewhere(texts: list[bytes], grams: np.ndarray, keys: np.ndarray, places: np.ndarray) -> list[tuple[int, int, int]]:
    """(fragment, first string, number) of the strings that start earlier in another place.

    A fragment starts at ``places`` in the document ``keys``.
    """
    found = []
    order = np.lexsort((places, keys)).tolist()
    first: dict[bytes, int] = {}
    for k in order:
        if first.setdefault(texts[k], k) != k:
            found.append((k, 0, len(texts[k]) - LENGTH + 1))
    own = np.array(list(first.values()), np.int64)
    _, group, size = np.unique(grams[own], return_inverse=True, return_counts=True)
    own = own[size[group] > 1]
    if not len(own):
        return found
    lengths = np.array([len(texts[k]) + 1 for k in own.tolist()])
    text = np.frombuffer(b"".join(texts[k] + END for k in own.tolist()), np.uint8)
    fragment = np.repeat(np.arange(len(own)), lengths)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = inside + LENGTH < lengths[fragment]
    suffixes = suffix_array(text, LENGTH)
    new = common_prefixes(text, suffixes, LENGTH) < LENGTH
    string = np.cumsum(new)
    kept = whole[suffixes]
    suffixes, string = suffixes[kept], string[kept]
    source = own[fragment[suffixes]]
    order = np.lexsort((places[source] + inside[suffixes], keys[source], string))
    later = np.r_[False, string[order][1:] == string[order][:-1]]
    hits = np.sort(suffixes[order][later])
    runs = np.flatnonzero(np.r_[True, np.diff(hits) != 1]) if len(hits) else []
    for a, b in zip(runs, [*runs[1:], len(hits)]):
        found.append((int(own[fragment[hits[a]]]), int(inside[hits[a]]), int(b - a)))
    return found


def spans_of_shard(table: pa.Table) -> pa.Table:
    """For each block of the shard, (place, number) of the strings to remove."""
    column = lambda name: table.column(name).to_pylist()
    blocks, texts, owner, spans = column("_block"), [], [], []
    numbers = {name: np.frombuffer(b"".join(column(name)), kind) for name, kind in (("grams", np.uint64), ("keys", np.int64), ("places", np.int64))}
    for row, body in enumerate(column("texts")):
        own = body.split(END)[:-1]
        texts += own
        owner += [row] * len(own)
    spans = [[np.frombuffer(s, np.int64)] for s in column("sure")]
    for k, at, count in earlier_elsewhere(texts, **numbers):
        spans[owner[k]].append((int(numbers["places"][k]) + at, count))
    packed = [np.concatenate(s).astype(np.int64).tobytes() for s in spans]
    return pa.table({"_block": pa.array(blocks, pa.int32()), "spans": pa.array(packed, pa.binary())})


def recurring_fragments(blocks: Blocks, text: str) -> DataFrame:
    """What the blocks send to the shards that compare fragments."""
    asked_shards, shards = blocks.shards(blocks.chars // 30), blocks.count
    grams = answer(ask(blocks, lambda table: Fragments(table, text).question(asked_shards)), crowd=CROWD)
    texts = blocks.texts.groupBy("_block")

    def judged(fragments: Fragments, answered: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Which fragments have a recurring gram, and which of these a crowded one."""
        asked = fragments.question(asked_shards)
        found = (asked.answers(answered) | asked.repeated)[asked.of]
        return found, found & asked.answers(answered, "crowded")[asked.of]

    def ask_strings(table: pa.Table, answered: pa.Table) -> pa.Table:
        if not any(any(bits) for bits in answered.column("crowded").to_pylist()):
            return Question(np.zeros(0, np.uint64), np.zeros(0, np.int64), 1).rows(0)
        fragments = Fragments(table, text)
        _, asked = fragments.strings(judged(fragments, answered)[1], asked_shards)
        return asked.rows(table.column("_block")[0].as_py())

    strings = answer(texts.cogroup(grams.groupBy("_block")).applyInArrow(ask_strings, ASKED), crowd=CROWD)

    def send(table: pa.Table, answered: pa.Table) -> pa.Table:
        fragments = Fragments(table, text)
        found, crowded = judged(fragments, answered)
        starts, asked = fragments.strings(crowded, asked_shards)
        again = (asked.answers(answered) | asked.repeated)[asked.of]
        fragments.keep(found & ~crowded, starts[again])
        return fragments.rows(table.column("_block")[0].as_py(), shards)

    return texts.cogroup(grams.union(strings).groupBy("_block")).applyInArrow(send, FRAGMENTS)


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``) for each row of ``docs``.

    ``kept`` holds the bytes that are left, ``n_spans`` counts the removed runs.
    """
    docs = docs.select(doc_id, text)
    blocks = Blocks(docs, text, doc_id)
    texts = blocks.texts.groupBy("_block")
    spans = recurring_fragments(blocks, text).groupBy("_shard").applyInArrow(spans_of_shard, SPANS)
    id_type = docs.schema[doc_id].dataType.simpleString()

    def cut(table: pa.Table, removals: pa.Table) -> pa.Table:
        table, raw, offsets = laid_out(table, text)
        change = np.zeros(offsets[-1] + LENGTH + 1, np.int64)
        pairs = np.frombuffer(b"".join(removals.column("spans").to_pylist()), np.int64).reshape(-1, 2)
        np.add.at(change, pairs[:, 0], 1)
        np.add.at(change, pairs[:, 0] + pairs[:, 1] + LENGTH - 1, -1)
        gone = np.cumsum(change) > 0
        removed, spans, kept = [], [], []
        for start, body in zip(offsets, raw):
            own = gone[start : start + len(body)]
            removed.append(int(own.sum()))
            spans.append(int(np.count_nonzero(own[1:] & ~own[:-1]) + (len(own) > 0 and own[0])))
            kept.append(np.frombuffer(body, np.uint8)[~own].tobytes() if removed[-1] else body)
        lengths = [len(r) for r in raw]
        return pa.table(
            {
                doc_id: table.column(doc_id), "n_bytes": pa.array(lengths, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary()),
            }
        )

    result = f"`{doc_id}` {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.cogroup(spans.groupBy("_block")).applyInArrow(cut, result)
