"""Removing phrases that an earlier document already holds.

A phrase is a run of ``PHRASE_WORDS`` words. Every word covered by a phrase
that also starts in a document with a smaller id is removed; phrases are judged
on the texts as they came.

Phrases are first confirmed as recurring by an exchange of hashes over all
documents. For each block of documents, the recurring passages found in it are
laid out in phrases that cover them and compiled into one Aho-Corasick
automaton over word numbers. All documents of the block are then streamed
through it, which locates every occurrence in one pass, however many passages
there are. An occurrence counts from the first document of the block for which
the phrase was confirmed.

Words are runs of characters other than ASCII white space, compared unchanged.
A NULL text has no words and stays NULL. Rows that share an id do not count as
earlier than each other; a NULL id comes before all others.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from orderlake.llm.exchange import Blocks, Question, answer, ask, mix

PHRASE_WORDS = 13
CHARS_PER_WORD = 5
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_FACTOR, WORD_FACTOR = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def powers(factor: int, n: int) -> np.ndarray:
    """``factor`` to the powers 0 to n - 1, modulo 2 to the 64."""
    out = np.full(max(n, 1), factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


class BlockWords:
    """The words of a block of texts: where they are, whose they are and their hashes."""

    def __init__(self, table: pa.Table, text: str):
        self.raw = [(t or "").encode("utf-8", "surrogatepass") for t in table.column(text).to_pylist()]
        self.keys = table.column("_key").to_numpy()
        joined = np.frombuffer(b" ".join([*self.raw, b""]), np.uint8)
        inside = np.r_[False, ~WHITE_SPACE[joined], False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.offsets = np.cumsum([0, *[len(r) + 1 for r in self.raw]])
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.joined = joined

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each phrase that lies in one document."""
        n = len(self.starts) - PHRASE_WORDS + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        up = powers(BYTE_FACTOR, len(self.joined))
        down = powers(pow(BYTE_FACTOR, -1, 1 << 64), len(self.joined))
        sums = np.r_[np.uint64(0), np.cumsum((self.joined.astype(np.uint64) + np.uint64(1)) * up)]
        words = mix((sums[self.ends] - sums[self.starts]) * down[self.starts])
        hashes = np.zeros(n, np.uint64)
        for k in range(PHRASE_WORDS):
            hashes = hashes * WORD_FACTOR + words[k : k + n]
        doc = np.repeat(np.arange(len(self.raw)), np.diff(self.bounds))
        first = np.flatnonzero(doc[:n] == doc[PHRASE_WORDS - 1 :])
        return first, mix(hashes[first])

    def words_of(self, k: int) -> list[bytes]:
        return self.raw[k].split()


def question(table: pa.Table, text: str, shards: int) -> tuple[BlockWords, np.ndarray, Question]:
    words = BlockWords(table, text)
    first, hashes = words.phrases()
    doc = np.searchsorted(words.bounds, first, "right") - 1
    return words, first, Question(hashes, words.keys[doc], shards)


def covering(first: list[int]) -> list[int]:
    """The fewest of the phrases that start at ``first`` (ascending) that cover all words the phrases cover."""
    chosen: list[int] = []
    for i, start in enumerate(first):
        last = i + 1 == len(first)
        if not chosen or start == chosen[-1] + PHRASE_WORDS or last or first[i + 1] > chosen[-1] + PHRASE_WORDS:
            chosen.append(start)
    return chosen


def removed_words(words: BlockWords, first: np.ndarray, recurring: np.ndarray) -> list[np.ndarray | None]:
    """For each document of the block, a mask of the words that recurring phrases cover (None: no word).

    ``recurring`` marks the phrases that an earlier document holds.
    """
    starts = first[recurring]
    cuts = np.searchsorted(starts, words.bounds)
    since: dict[tuple, int] = {}
    number: dict[bytes, int] = {}
    for k in np.flatnonzero(np.diff(cuts)):
        own = words.words_of(k)
        for at in covering((starts[cuts[k] : cuts[k + 1]] - words.bounds[k]).tolist()):
            phrase = tuple(number.setdefault(w, len(number) + 1) for w in own[at : at + PHRASE_WORDS])
            since[phrase] = min(since.get(phrase, words.keys[k]), words.keys[k])
    if not since:
        return [None] * len(words.raw)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for phrase, key in since.items():
        automaton.add_word(phrase, key)
    automaton.make_automaton()
    out: list[np.ndarray | None] = []
    for k, key in enumerate(words.keys):
        numbers = tuple(number.get(w, 0) for w in words.words_of(k))
        ends = [end for end, known in automaton.iter(numbers) if known <= key] if len(numbers) >= PHRASE_WORDS else []
        if not ends:
            out.append(None)
            continue
        change = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(change, np.array(ends) - PHRASE_WORDS + 1, 1)
        np.add.at(change, np.array(ends) + 1, -1)
        out.append(np.cumsum(change)[:-1] > 0)
    return out


def without(raw: bytes, starts: np.ndarray, ends: np.ndarray, removed: np.ndarray) -> str:
    """The text without the removed words; white space between kept neighbours stays as it was."""
    kept = np.r_[False, ~removed, False]
    edges = np.flatnonzero(kept[1:] != kept[:-1])
    runs = [raw[starts[a] : ends[b - 1]] for a, b in zip(edges[::2], edges[1::2])]
    return b" ".join(runs).decode("utf-8", "surrogatepass")


def remove_repeats(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", counts: tuple[str, ...] = ("n_words", "n_removed")
) -> DataFrame:
    """``docs`` with repeated phrases cut from ``text``, and the columns ``counts``.

    ``counts`` may name ``n_words``, ``n_removed``, both or neither; input
    columns of these names are replaced.
    """
    docs = docs.drop(*counts)
    blocks = Blocks(docs, text, doc_id)
    shards = blocks.shards(blocks.chars // CHARS_PER_WORD)
    schema = StructType([*docs.schema, *[StructField(c, LongType()) for c in counts]])
    arrow = to_arrow_schema(schema)
    answers = answer(ask(blocks, lambda table: question(table, text, shards)[2]))

    def cut(table: pa.Table, answered: pa.Table) -> pa.Table:
        if not table.num_rows:
            return arrow.empty_table()
        words, first, asked = question(table, text, shards)
        keys = words.keys[np.searchsorted(words.bounds, first, "right") - 1]
        # An earlier document may be in another block, or in this one.
        recurring = asked.answers(answered)[asked.of] | (keys > asked.keys[asked.of])
        texts, removed = table.column(text).to_pylist(), []
        for k, mask in enumerate(removed_words(words, first, recurring)):
            removed.append(0 if mask is None else int(mask.sum()))
            if mask is not None:
                own = slice(words.bounds[k], words.bounds[k + 1])
                at = words.offsets[k]
                texts[k] = without(words.raw[k], words.starts[own] - at, words.ends[own] - at, mask)
        new = {text: texts, "n_words": np.diff(words.bounds), "n_removed": removed}
        return pa.table([pa.array(new[f.name], f.type) if f.name in new else table.column(f.name).cast(f.type) for f in arrow], schema=arrow)

    return blocks.texts.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(cut, schema)
