"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it. Rules differ widely in what they
cost and in how many documents they reject, so ``rule_order`` measures both
on a sample and sorts the rules by rejections per second; ``passes`` then stops
at the first rule that rejects. The order changes the run time only,
never the verdict.

A NULL text counts as an empty one; a text without words is rejected.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import add_columns, where_text

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
#: Share of the documents on which rules are timed.
SAMPLE_FRACTION = 0.01


class Text:
    """A document with its features, each computed when first asked for.

    Words are runs of bytes other than ASCII white space.
    """

    def __init__(self, text: str | None):
        self.text = text or ""
        self.raw = self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode("utf-8", "surrogatepass"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of five words that the text holds more than once."""
        w = self.words
        windows = list(zip(*(w[i:] for i in range(WINDOW_WORDS))))
        if len(set(windows)) == len(windows):
            return 0
        counts = Counter(windows)
        covered = end = 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                covered += start + WINDOW_WORDS - max(start, end)
                end = start + WINDOW_WORDS
        return covered

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before them."""
        return sum(map(bytes.__eq__, self.words, self.words[1:]))

    @cached_property
    def n_upper(self) -> int:
        return sum(map(str.isupper, self.text))


#: Name to test; a test that holds rejects the document.
RULES: dict[str, Callable[[Text], bool]] = {
    "few_words": lambda t: len(t.words) < 10,
    "repeated_windows": lambda t: 100 * t.n_repeat_words > 20 * len(t.words),
    "symbols": lambda t: 10 * t.n_symbols > len(t.words),
    "stutter": lambda t: 10 * t.n_stutters > 3 * len(t.words),
    "repeated_lines": lambda t: 2 * t.n_dup_lines > len(t.lines),
    "shouting": lambda t: 2 * t.n_upper > t.word_chars,
}
BASE_RULES = ("few_words", "repeated_windows")


def rule_order(docs: DataFrame, text: str = "text", fraction: float = SAMPLE_FRACTION) -> list[str]:
    """Rule names by rejections per second on a random ``fraction`` of ``docs``, best first.

    Only one row of sums per rule reaches the driver. Rules keep their listed
    order where the sample is empty.
    """

    def make():
        def measure(texts: list) -> list:
            seconds, rejected = [], []
            for t in texts:
                took, hit = [], []
                for rule in RULES.values():
                    fresh = Text(t)
                    began = time.perf_counter()
                    hit.append(int(rule(fresh)))
                    took.append(time.perf_counter() - began)
                seconds.append(took)
                rejected.append(hit)
            return [seconds, rejected]

        return measure

    sample = docs.select(text).sample(fraction=fraction, seed=7)
    measured = add_columns(sample, "seconds array<double>, rejected array<int>", make, text, keep=[])
    sums = measured.select(F.posexplode(F.arrays_zip("seconds", "rejected"))).groupBy("pos").agg(
        F.sum("col.seconds").alias("seconds"), F.sum("col.rejected").alias("rejected")
    )
    value = {r["pos"]: r["rejected"] / max(r["seconds"], 1e-9) for r in sums.collect()}
    names = list(RULES)
    return sorted(names, key=lambda n: -value.get(names.index(n), 0.0))


def passes(document: Text, order: list[str]) -> bool:
    """Whether no rule rejects; stops at the first that does."""
    return not any(RULES[name](document) for name in order)


def keep_good(docs: DataFrame, text: str = "text", order: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` that no rule rejects; rules run in ``order`` (default: measured)."""
    order = order or rule_order(docs, text)
    return where_text(docs, lambda: lambda texts: [passes(Text(t), order) for t in texts], text)


def quality_report(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The cascade's verdict next to the counts that explain it.

    Returns the columns ``keep`` with ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too
    few words, or over a fifth of them in repeated windows) and ``kept``.
    """
    order = rule_order(docs, text)

    def row(t: str | None) -> tuple:
        d = Text(t)
        kept = passes(d, order)
        base_failed = not kept and any(RULES[name](d) for name in BASE_RULES)
        return len(d.words), d.word_chars, d.n_symbols, d.n_dup_lines, d.n_repeat_words, base_failed, kept

    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean"
    )
    return add_columns(docs, fields, lambda: lambda texts: list(zip(*map(row, texts))), text, keep)
