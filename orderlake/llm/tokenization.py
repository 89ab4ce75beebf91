"""Token ids of whole texts by a tokenizer file, with a memory of known words.

Most of a corpus is words seen before, and a tokenizer never merges across the
start of white space. So texts are cut there, each distinct part is encoded
once, and the ids of a text are put together from its parts. Signs at the end
of a new part are encoded apart from its word, which may be known already.
New words of letters only are encoded many at a time, as one line.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable
from functools import lru_cache, partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

KNOWN_PARTS = 300_000
WORDS_A_LINE = 500
SPACE_AFTER_SPACE = re.compile(r"\s ")
SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")
#: Signs that a tokenizer never joins to a letter or digit before them. An apostrophe may begin "'s".
SIGNS = string.punctuation.replace("'", "")
#: Composing letters (NFC), as a tokenizer may do first, leaves all letters before this one as they are.
FIRST_COMPOSED = "\N{LATIN CAPITAL LETTER A WITH CARON}"
SPACE_BYTE = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"  # how byte-level vocabularies write a space


def parts_after_space(text: str) -> list:
    """The text cut at spaces that follow a word, for byte-level vocabularies.

    Every part but the first stands for itself with the space before it. The
    first, which has none, is a tuple to tell it apart.
    """
    parts = SPACE_AFTER_WORD.split(text) if SPACE_AFTER_SPACE.search(text) else text.split(" ")
    parts[0] = (parts[0],)
    return parts


def without_signs(part: tuple | str) -> tuple | str:
    """The part without the signs at its end, if their ids simply follow those of the word."""
    if isinstance(part, tuple) or part[-1:].isalpha():
        return part
    word = part.rstrip(SIGNS)
    last = word[-1:]
    return word if last.isalnum() and last.isascii() else part


def text_of(part: tuple | str) -> str:
    """What a part of ``parts_after_space`` stands for in the text."""
    return part[0] if isinstance(part, tuple) else f" {part}"


class WordMemory:
    """Encodes texts with the tokenizer of ``path``; strings of special tokens are ordinary text.

    ``drops_space`` marks vocabularies that drop white space and lower-case all
    letters. They are for ``encode_words``, the byte-level ones for ``encode``.
    """

    def __init__(self, path: str, drops_space: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict = {}
        self._alone = (lambda part: part) if drops_space else (lambda part: (part,))
        self._text = (lambda part: part) if drops_space else text_of
        # The same model without rules for signs and capitals, which words of small letters do not need.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        # Every word of letters has one token with the mark: its last one, or its first one.
        self.ends_marked = drops_space
        marked = [i for t, i in self.tokenizer.get_vocab().items() if (t.endswith("</w>") if drops_space else t[0] == SPACE_BYTE)]
        self.marks = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.marks[marked] = True

    def _read(self, texts: list[str], plain: bool = False) -> list[bytes]:
        """The ids of each text, encoded by itself."""
        tokenizer = self.plain if plain else self.tokenizer
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _read_words(self, words: list[str], plain: bool = False) -> list[bytes]:
        """The ids of each word of letters, encoded as lines and cut at the marked tokens."""
        lines = [words[k : k + WORDS_A_LINE] for k in range(0, len(words), WORDS_A_LINE)]
        between, out = " " if self.ends_marked else "", []
        for line, ids in zip(lines, self._read([between.join(line) for line in lines], plain)):
            cuts = np.flatnonzero(self.marks[np.frombuffer(ids, np.uint32)])
            if len(cuts) != len(line):  # a letter that the tokenizer turns into something else
                out += self._read(line)
                continue
            cuts = [0, *(4 * cuts + 4).tolist()] if self.ends_marked else [*(4 * cuts).tolist(), len(ids)]
            out += [ids[a:b] for a, b in pairwise(cuts)]
        return out

    def _learn(self, parts: list) -> None:
        small, words, others = [], [], []
        for part in parts:
            text = self._text(part)
            if not self.ends_marked:
                group = words if text[:1] == " " and text[1:].isalpha() else others
            elif not text.isalpha():
                group = others
            else:
                group = small if text.islower() and (text.isascii() or max(text) < FIRST_COMPOSED) else words
            group.append((part, text))
        for group, read in ((small, partial(self._read_words, plain=True)), (words, self._read_words), (others, self._read)):
            self.known.update(zip((p for p, _ in group), read([t for _, t in group])))

    def _remember(self, parts: Iterable) -> None:
        """Encode the parts that are not known yet."""
        if len(self.known) > KNOWN_PARTS:
            # Frequent words are met early, so the later half is forgotten.
            self.known = dict(islice(self.known.items(), KNOWN_PARTS // 2))
        new = {p: without_signs(p) for p in parts if p not in self.known}
        signs = {p: self._alone(p[len(word) :]) for p, word in new.items() if len(word) < len(p)}
        self._learn(list({*new.values(), *signs.values()}.difference(self.known)))
        for part, after in signs.items():
            self.known[part] = self.known[new[part]] + self.known[after]

    def encode(self, texts: list, end_id: int) -> list[np.ndarray]:
        """The ids of each text (None: empty), followed by ``end_id``."""
        parts = [parts_after_space(t or "") for t in texts]
        self._remember(set().union(*parts))
        known, end = self.known.__getitem__, array("I", [end_id]).tobytes()
        return [np.frombuffer(b"".join([*map(known, row), end]), np.uint32) for row in parts]

    def encode_words(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, each text followed by ``end_id``, and how many ids each text has.

        Arrow cuts the texts and finds the distinct words, so that each is looked up once.
        """
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        # Words hold no space, so joining and splitting them again is a fast way into Python.
        all_words = pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary)
        distinct = pc.binary_join(all_words, " ")[0].as_py().split(" ") if len(coded.dictionary) else []
        self._remember(distinct)
        ids = [*map(self.known.__getitem__, distinct), array("I", [end_id]).tobytes()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
        word = np.insert(coded.indices.to_numpy(zero_copy_only=False), ends, len(distinct))
        n = sizes[word]
        before = np.cumsum(n) - n
        place = np.repeat(starts[word] - before, n) + np.arange(n.sum())
        of_text = np.diff(np.r_[0, np.cumsum(n)[ends + np.arange(len(ends))]])
        return np.frombuffer(b"".join(ids), np.uint32)[place], of_text


@lru_cache(maxsize=2)
def load(path: str, drops_space: bool) -> WordMemory:
    return WordMemory(path, drops_space)
