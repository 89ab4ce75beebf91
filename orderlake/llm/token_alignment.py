"""Aligning the tokens of two tokenizers on the bytes of the same text.

A byte-level BPE tokenizer (A) and a SentencePiece model (B) cut a text at
different places. Where a token of each ends at the same byte, the text falls
into groups, and the last tokens of a group are linked. ``align`` finds them:

* the character offsets of A's tokens and the spans of B's are coarse cuts;
* between two cuts, characters of several bytes may be shared by tokens, and
  characters unknown to B are written as bytes. There the bytes that the tokens
  stand for give the finer cuts.

Neither tokenizer joins a letter to a space or sign behind it, so texts are cut
there and each distinct part is aligned once and remembered.

``count_links`` then counts how often the whole corpus links each pair of ids.
Documents lie in blocks of a few megabytes. A block sends each distinct pair
once and gets its count back, so the counts are never gathered in one place.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderlake.llm.batches import add_columns
from orderlake.sources.scratch import stored

#: Before a space that follows a word, and between a letter and a sign. An apostrophe may begin "'s".
SIGNS = re.escape(string.punctuation.replace("'", ""))
BETWEEN_PARTS = re.compile(rf"(?<=\S)(?= )|(?<=[a-zA-Z])(?=[{SIGNS}])")
#: Parts that a task remembers, and the longest of them.
KNOWN_PARTS = 120_000
KNOWN_LENGTH = 64
PARTS_A_LINE = 500
BLOCK_CHARS = 8_000_000
#: Added columns. ``links`` holds a number per link, A's id times the size of B's vocabulary plus B's id.
ALIGNED = "n_a long, n_b long, n_groups long, groups string, links binary, _block long"
COUNTED = "n_links long, n_best long, count_sum long"


def link_type(sizes: tuple[int, int]) -> np.dtype:
    """The smallest type that holds every link of vocabularies of these sizes."""
    return np.dtype("<u4" if sizes[0] * sizes[1] <= 1 << 32 else "<u8")


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, have the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    values = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    assert values.keys() == set(ByteLevel.alphabet())
    return values


def refined(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The byte at which each token ends, from coarse ends and the bytes that the tokens stand for.

    Tokens that share a character have its end as theirs. Only the last of them
    reaches it; the others stop short of it by the bytes behind them.
    """
    last = np.searchsorted(ends, ends, side="right") - 1
    total = np.cumsum(lengths)
    return ends - (total[last] - total)


class Aligner:
    """Aligns texts for one pair of tokenizers and remembers parts of them."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_model)
        self.size_b = self.b.get_piece_size()
        self.link = link_type((self.a.get_vocab_size(), self.size_b))
        self.space_b = self.b.piece_to_id("▁")
        values = byte_values()
        self.bytes_a = {i: bytes(map(values.get, t)) for t, i in self.a.get_vocab().items() if values.keys() >= set(t)}
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(self.b.id_to_piece(list(range(self.size_b))))
        ]
        self.length_a = np.zeros(self.a.get_vocab_size(), np.int64)
        self.length_a[list(self.bytes_a)] = list(map(len, self.bytes_a.values()))
        self.length_b = np.array(list(map(len, self.bytes_b)))
        self.is_byte = np.array([self.b.is_byte(i) for i in range(self.size_b)])
        #: Every id with the sign behind it: inside a side, after A's side, after B's.
        self.written = [np.array([f"{i}{sign}" for i in range(max(self.size_b, len(self.length_a)))], object) for sign in ",|;"]
        in_texts = [i for i in range(self.size_b) if not (self.b.is_control(i) or self.b.is_unknown(i))]
        inseparable = any(BETWEEN_PARTS.search(self.bytes_b[i].decode("utf-8", "replace")) for i in in_texts)
        self.cut = (lambda text: [text]) if inseparable else BETWEEN_PARTS.split
        self.known: dict[str, tuple | None] = {}

    def _align(self, parts: list[str]) -> dict[str, tuple | None]:
        """(groups, links, tokens of A, tokens of B) of each part; None if its tokens have other bytes.

        Many parts are aligned as one line. White space at the end of a part
        would run into the next one, so such parts are lines of their own.
        """
        open_end = [p for p in parts if p[-1].isspace()]
        others = [p for p in parts if not p[-1].isspace()]
        lines = [[p] for p in open_end] + [others[k : k + PARTS_A_LINE] for k in range(0, len(others), PARTS_A_LINE)]
        found: dict[str, tuple | None] = {}
        while lines:
            line = lines.pop()
            aligned = self._align_line(line)
            if aligned is not None:
                found.update(zip(line, aligned))
            elif len(line) == 1:
                found[line[0]] = None
            else:
                lines += [line[: len(line) // 2], line[len(line) // 2 :]]
        return found

    def _align_line(self, parts: list[str]) -> list[tuple] | None:
        """The parts of one line, or None if a tokenizer changed a text of it."""
        # A part that follows a letter gets one, so that it stays apart from the part before.
        line = "".join([p if p[0] == " " else f" a{p}" for p in parts])
        a = self.a.encode(line, add_special_tokens=False)
        # B puts a space before every text that is not empty.
        spans = [(t.id, t.begin, t.end) for t in self.b.encode(line[1:], return_type="proto").pieces] or [(self.space_b, 0, 0)]
        ids_a, (ids_b, starts_b, ends_b) = np.array(a.ids), np.array(spans).T
        raw = line.encode()
        if not b"".join(map(self.bytes_a.get, a.ids)) == b"".join([self.bytes_b[t[0]] for t in spans]) == raw:
            return None
        code = np.frombuffer(line.encode("utf-32-le"), np.uint32)
        places = np.r_[0, np.cumsum(1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))]
        ends_a = refined(places[np.array(a.offsets)[:, 1]], self.length_a[ids_a])
        # The span of a character written as bytes belongs to the last of them; the others take it over.
        without_span = (starts_b == ends_b) & self.is_byte[ids_b]
        coarse = np.minimum.accumulate(np.where(without_span, len(raw), ends_b + 1)[::-1])[::-1]
        ends_b = refined(coarse, self.length_b[ids_b])

        both, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        links = ids_a[last_a] * self.size_b + ids_b[last_b]
        texts = np.concatenate([self.written[0][ids_a], self.written[0][ids_b]])
        texts[last_a] = self.written[1][ids_a[last_a]]
        texts[len(ids_a) + last_b] = self.written[2][ids_b[last_b]]
        group = np.concatenate([2 * np.searchsorted(both, ends_a), 2 * np.searchsorted(both, ends_b) + 1])
        texts = texts[np.argsort(group, kind="stable")].tolist()

        size = np.array([len(p) if p.isascii() else len(p.encode()) for p in parts])
        stops = np.cumsum(size + [2 * (p[0] != " ") for p in parts])
        bounds = np.stack([stops - size, stops])
        in_a, in_b, in_both = (np.searchsorted(x, bounds, side="right") for x in (ends_a, ends_b, both))
        packed, width = links.astype(self.link).tobytes(), self.link.itemsize
        return [
            ("".join(texts[i + j : to_i + to_j])[:-1], packed[width * k : width * to_k], to_i - i, to_j - j)
            for i, to_i, j, to_j, k, to_k in zip(*in_a.tolist(), *in_b.tolist(), *in_both.tolist())
        ]

    def __call__(self, texts: list) -> list[tuple[str, bytes, int, int]]:
        """Groups, links and numbers of tokens of each text, all empty if it has no tokens."""
        rows = [self.cut(f" {t}") if t else [] for t in texts]
        if len(self.known) > KNOWN_PARTS:
            # Frequent parts are met early, so the later half is forgotten.
            self.known = dict(islice(self.known.items(), KNOWN_PARTS // 2))
        new = list(set().union(*rows).difference(self.known))
        self.known.update(self._align(new))
        out = []
        for row in rows:
            parts = list(map(self.known.__getitem__, row))
            if not parts or None in parts:
                out.append(("", b"", 0, 0))
                continue
            groups, links, a, b = zip(*parts)
            out.append((";".join(groups), b"".join(links), sum(a), sum(b)))
        for part in new:
            if len(part) > KNOWN_LENGTH:
                del self.known[part]
        return out


@lru_cache(maxsize=1)
def load(byte_tokenizer: str, piece_model: str) -> Aligner:
    return Aligner(byte_tokenizer, piece_model)


def vocabulary_sizes(byte_tokenizer: str, piece_model: str) -> tuple[int, int]:
    sizes = Tokenizer.from_file(byte_tokenizer).get_vocab_size(), SentencePieceProcessor(model_file=piece_model).get_piece_size()
    return sizes


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with those of ``ALIGNED``, one row for each row of ``docs``.

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. NULL and empty texts have
    no tokens, nor do texts that either tokenizer changes: zeros and empty values.
    Input columns with a name of ``ALIGNED`` are replaced.
    """

    width = link_type(vocabulary_sizes(byte_tokenizer, piece_model)).itemsize

    def make():
        task, seen = TaskContext.get().partitionId(), 0

        def run(texts: list) -> list:
            nonlocal seen
            seen += sum(len(t or "") for t in texts)
            block = (task << 32) + seen // BLOCK_CHARS
            groups, links, a, b = zip(*load(byte_tokenizer, piece_model)(texts)) if texts else ((), (), (), ())
            return [a, b, [len(x) // width for x in links], groups, links, [block] * len(texts)]

        return run

    return add_columns(docs, ALIGNED, make, keep=keep, batch_bytes=1 << 20)


def _distinct_links(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """Each distinct link of every block in a batch, with its number there."""
    for batch in batches:
        blocks = batch.column("_block").to_numpy()
        bounds = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1], True]) if len(blocks) else np.zeros(1, np.int64)
        for start, end in zip(bounds[:-1], bounds[1:]):
            links = np.frombuffer(b"".join(batch.column("links")[start:end].to_pylist()), kind)
            link, n = np.unique(links, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(link), blocks[start])), pa.array(link.astype(np.int64)), pa.array(n.astype(np.int64))],
                names=["_block", "link", "n"],
            )


def count_links(aligned: DataFrame, sizes: tuple[int, int]) -> DataFrame:
    """``aligned``, stored, without ``links`` and with the columns of ``COUNTED``.

    A link's count is how many links of all documents have its pair of ids;
    ``count_sum`` adds these up, and ``n_best`` counts the links whose pair is
    the most frequent one of B's id, ties included. ``sizes`` are those of both
    vocabularies.
    """
    kind = link_type(sizes)
    distinct = lambda batches: _distinct_links(batches, kind)
    asked = stored(aligned.select("_block", "links").mapInArrow(distinct, "_block long, link long, n long"), "links")
    of_b = Window.partitionBy(F.col("link") % sizes[1])  # at most one row for each id of A
    counts = asked.groupBy("link").agg(F.sum("n").alias("total")).withColumn("best", F.col("total") == F.max("total").over(of_b))
    answers = asked.select("_block", "link").distinct().join(counts, "link")
    kept = [c for c in aligned.columns if c not in ("links", "_block", "n_links", "n_best", "count_sum")]
    schema = StructType([aligned.schema[c] for c in kept] + list(StructType.fromDDL(COUNTED)))
    arrow = to_arrow_schema(schema)

    def weigh(docs: pa.Table, answered: pa.Table) -> pa.Table:
        order = np.argsort(answered.column("link").to_numpy())
        known = answered.column("link").to_numpy()[order]
        links = docs.column("links").to_pylist()
        ends = np.cumsum([0, *(len(x) // kind.itemsize for x in links)])
        at = order[np.searchsorted(known, np.frombuffer(b"".join(links), kind))]
        sums = [np.r_[0, np.cumsum(answered.column(c).to_numpy()[at].astype(np.int64))][ends] for c in ("best", "total")]
        new = [pa.array(np.diff(x)) for x in (ends, *sums)]
        return pa.Table.from_arrays([*(docs.column(c) for c in kept), *new], names=arrow.names).cast(arrow)

    return aligned.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(weigh, schema)
