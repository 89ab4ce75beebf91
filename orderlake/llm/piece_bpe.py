"""SentencePiece BPE encoding by backtracking over longest matches.

SentencePiece merges the best-scored pair of neighbours until none is left. The
same ids come from one walk over the text, because a row of pieces is the
result of those merges exactly when every two neighbours are the result for
their own joined text:

* an Aho-Corasick automaton finds every piece that occurs in the text;
* the walk takes the longest piece at its position that goes with the one
  before it, which is tried by merging the two pieces' characters again;
* where no piece goes on, the position is marked in a bitfield as failed and
  the walk steps back to the next shorter piece.

Texts are cut where no piece of the vocabulary reaches across, and each distinct
part is walked once and remembered. Characters outside the
vocabulary become one id per byte, and nothing merges across them. A NULL or
empty text has no ids.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from orderlake.llm.batches import add_columns

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"  # how the vocabulary writes a space
#: Spaces, then signs, then letters. A vocabulary whose pieces all have this form never merges across two parts.
PART = regex.compile(rf"{SPACE}*[^{SPACE}\p{{L}}]*\p{{L}}*")
#: Parts that a task remembers, and the longest of them.
KNOWN_PARTS = 300_000
KNOWN_LENGTH = 64
KNOWN_PAIRS = 1_000_000
NEVER = float("inf")


class PieceBPE:
    """Encoder and decoder of one SentencePiece BPE model file."""

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        self._require_plain_bpe()
        p = self.processor
        ids = [i for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))]
        self.piece = {i: p.id_to_piece(i) for i in ids}
        self.costs = {self.piece[i]: -p.get_score(i) for i in ids}
        self.ids = {piece: i for i, piece in self.piece.items()}
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.byte_ids = np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.merged(piece) == [piece]:  # others never come out of the merges
                self.automaton.add_word(piece, i)
        self.lengths = {i: len(piece) for i, piece in self.piece.items()}
        #: For each piece the next shorter one that it begins with.
        self.shorter = {
            i: next((self.ids[p[:k]] for k in range(len(p) - 1, 0, -1) if self.automaton.exists(p[:k])), None)
            for i, p in self.piece.items()
        }
        self.automaton.make_automaton()
        self.cut = PART.findall if all(map(PART.fullmatch, self.ids)) else lambda text: [text]
        self.known: dict[str, bytes] = {"": b""}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _require_plain_bpe(self) -> None:
        model = sentencepiece_model_pb2.ModelProto.FromString(self.processor.serialized_model_proto())
        rules = model.normalizer_spec
        plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not plain or not model.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback and unchanged text are supported")

    def merged(self, text: str, border: int = 0) -> list[str] | None:
        """The pieces that the merges leave of a short text: best score first, leftmost of equals.

        None once a merge crosses ``border``, a place in the text.
        """
        parts, cost = list(text), self.costs.get
        costs = [cost(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        between = border - 1  # the pair across the border
        while costs and (best := min(costs)) < NEVER:
            k = costs.index(best)
            if k == between:
                return None
            between -= k < between
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del costs[k]
            if k:
                costs[k - 1] = cost(parts[k - 1] + parts[k], NEVER)
            if k < len(costs):
                costs[k] = cost(parts[k] + parts[k + 1], NEVER)
        return parts

    def go_together(self, left: int, right: int) -> bool:
        """Whether merging the text of both pieces gives these two again."""
        pair = (left, right)
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= KNOWN_PAIRS:
                self.pairs.clear()
            a, b = self.piece[left], self.piece[right]
            known = self.pairs[pair] = self.merged(a + b, len(a)) == [a, b]
        return known

    def walk(self, text: str) -> list[int]:
        """The ids of a text whose characters are all in the vocabulary."""
        n, lengths, shorter = len(text), self.lengths, self.shorter
        # Matches come by their end, so the longest one at a position is the last.
        longest = {end - lengths[i] + 1: i for end, i in self.automaton.iter(text)}
        failed = bytearray(n // 8 + 1)
        path: list[int] = []
        at, i = 0, longest[0]
        while True:
            end = at + lengths[i]
            if not failed[end >> 3] >> (end & 7) & 1 and (not path or self.go_together(path[-1], i)):
                path.append(i)
                if end == n:
                    return path
                at, i = end, longest[end]
                continue
            i = shorter[i]
            while i is None:  # nothing goes on from here: back to the piece before
                failed[at >> 3] |= 1 << (at & 7)
                i = path.pop()
                at -= lengths[i]
                i = shorter[i]

    def encode_part(self, part: str) -> bytes:
        """The ids of one part, as the bytes of an int32 array."""
        if self.characters.issuperset(part):
            return np.array(self.walk(part), np.int32).tobytes()
        out, start = [], 0
        for k, c in enumerate(part):
            if c not in self.characters:
                if start < k:
                    out += self.walk(part[start:k])
                out += self.byte_ids[list(c.encode())].tolist()
                start = k + 1
        if start < len(part):
            out += self.walk(part[start:])
        return np.array(out, np.int32).tobytes()

    def encode(self, texts: list) -> list[np.ndarray]:
        """The ids of each text (None: empty)."""
        rows = [self.cut(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KNOWN_PARTS:
            # Frequent parts are met early, so the later half is forgotten.
            self.known = dict(islice(self.known.items(), KNOWN_PARTS // 2))
        new = set().union(*rows).difference(self.known)
        long = {p: self.encode_part(p) for p in new if len(p) > KNOWN_LENGTH}
        self.known.update((p, self.encode_part(p)) for p in new if len(p) <= KNOWN_LENGTH)
        ids = self.known.__getitem__ if not long else lambda p: long[p] if p in long else self.known[p]
        return [np.frombuffer(b"".join(map(ids, row)), np.int32) for row in rows]

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


@lru_cache(maxsize=1)
def load(path: str) -> PieceBPE:
    return PieceBPE(path)


def encode(docs: DataFrame, model_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with ``ids``, the ids of the whole text.

    Rows come back one for one, repeated ones included; an input column named
    ``ids`` is replaced.
    """
    return add_columns(docs, "ids array<int>", lambda: lambda texts: [load(model_path).encode(texts)], text, keep)


def decode(rows: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """``rows`` with ``text`` decoded from the column ``ids`` (NULL: empty)."""
    run = lambda lists: [[load(model_path).decode(np.array(x or [], np.int32)) for x in lists]]
    return add_columns(rows, "text string", lambda: run, ids)
