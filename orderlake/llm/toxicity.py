"""Toxicity scores from a weighted lexicon.

Texts are lower-cased, look-alike letters and digits written for letters are
folded ("1d\N{CYRILLIC SMALL LETTER I}0t" reads "idiot"), and everything between words becomes one
space. An Aho-Corasick automaton finds all lexicon entries in one pass. An
entry is a whole word or the beginning of one; a word counts with its
heaviest entry, unless an exception phrase covers it. The sum, divided by the
square root of the length, becomes a probability through a fitted logistic
curve.

``learn`` takes entries, weights (log ratios of document frequencies),
exception phrases (two words around a hit that only harmless documents hold)
and the curve from labelled documents.

A NULL or empty text gets the score of a text without hits. With labels of
one class only, or none, the lexicon is empty and every text gets the share
of toxic labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import add_columns, where_text

#: Look-alike letters of other scripts, then digits and signs written for letters.
LOOK_ALIKES = str.maketrans(
    "аеорсухіјѕԁԛтмнквαορινκτ",
    "aeopcyxijsdqtmhkbaopivkt",
)
DIGITS = str.maketrans("013457@$", "oieastas")
SIGNS_AFTER_WORDS = re.compile(r"[@$]+(?!\w)")
BETWEEN_WORDS = re.compile(r"[\W_]+")

#: Bounds of the model: labelled documents read, lexicon entries, exception phrases.
MAX_LABELLED = 20_000
MAX_ENTRIES = 5_000
MAX_PHRASES = 1_000
PREFIX_LENGTHS = range(4, 9)
MIN_DOCUMENTS = 5
MIN_WEIGHT = 2.0
TOXIC_FROM = 0.7


def fold(text: str | None) -> str:
    """The text as the automaton reads it: folded words with a space before and after each."""
    t = SIGNS_AFTER_WORDS.sub(" ", (text or "").lower())
    return f" {BETWEEN_WORDS.sub(' ', t.translate(LOOK_ALIKES).translate(DIGITS)).strip()} "


def entries_of(word: str) -> set[str]:
    """The lexicon entries that a word can match: itself, and its beginnings."""
    found = {f" {word[:n]}" for n in PREFIX_LENGTHS if n <= len(word)}
    return found | {f" {word} "} if len(word) > 2 else found


@dataclass
class Lexicon:
    weights: dict[str, float] = field(default_factory=dict)
    exceptions: set[str] = field(default_factory=set)
    slope: float = 0.0
    intercept: float = 0.0

    def matcher(self):
        """From a text to its hits: (start, end, weight) of words in the folded text, and that text."""
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), None))
        if len(automaton):
            automaton.make_automaton()

        def match(text: str | None) -> tuple[list[tuple[int, int, float]], str]:
            folded, best, excused = fold(text), {}, []
            for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
                start = end - length + 1
                if weight is None:
                    excused.append((start, end))
                else:
                    best[start] = max(weight, best.get(start, 0.0))
            hits = [(s, folded.index(" ", s + 1), w) for s, w in best.items()]
            if excused:
                hits = [h for h in hits if not any(a <= h[0] and h[1] <= b for a, b in excused)]
            return hits, folded

        return match

    def score(self, strength: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * strength + self.intercept))))


def strength_of(hits: list, folded: str) -> float:
    """Summed weights over the square root of the number of words, on a log scale."""
    return math.log1p(sum(w for _, _, w in hits) / math.sqrt(folded.count(" ") + 20))


def _count_entries(labelled: DataFrame) -> DataFrame:
    """Documents of each class that hold an entry, for entries in enough toxic ones."""

    def make():
        def count(texts: list) -> list:
            rows = []
            for t in texts:
                found = set()
                for word in set(fold(t).split()):
                    found |= entries_of(word)
                rows.append(list(found))
            return [rows]

        return count

    held = add_columns(labelled, "entries array<string>", make, keep=["label"])
    counts = held.select("label", F.explode("entries").alias("entry")).groupBy("entry").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    return counts.where(F.col("toxic") >= MIN_DOCUMENTS)


def _harmless_phrases(labelled: DataFrame, lexicon: Lexicon) -> set[str]:
    """Two-word phrases with a hit that occur in several harmless documents and in no toxic one."""

    def make():
        match = lexicon.matcher()

        def phrases(texts: list) -> list:
            rows = []
            for t in texts:
                hits, folded = match(t)
                near = set()
                for start, end, _ in hits:
                    before, after = folded.rfind(" ", 0, start), folded.find(" ", end + 1)
                    near |= {folded[before : end + 1]} if before >= 0 else set()
                    near |= {folded[start : after + 1]} if after >= 0 else set()
                rows.append(list(near))
            return [rows]

        return phrases

    held = add_columns(labelled, "phrases array<string>", make, keep=["label"])
    counts = held.select("label", F.explode("phrases").alias("phrase")).groupBy("phrase").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")
    )
    harmless = counts.where((F.col("toxic") == 0) & (F.col("n") >= MIN_DOCUMENTS))
    return {r["phrase"] for r in harmless.orderBy(F.desc("n"), "phrase").limit(MAX_PHRASES).collect()}


def _fit_curve(strengths: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression, by Newton's method."""
    x = np.column_stack([strengths, np.ones(len(strengths))])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (labels - p) - 0.01 * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def learn(labelled: DataFrame) -> Lexicon:
    """Fit a lexicon on ``labelled`` (``text``, ``label`` 0 or 1), a bounded sample.

    Entry and phrase counts are Spark aggregations. The driver receives at
    most ``MAX_ENTRIES`` entries, ``MAX_PHRASES`` phrases and two numbers per
    labelled document.
    """
    sizes = Counter({r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()})
    toxic, clean = sizes[1], sizes[0]
    if not toxic or not clean:
        share = (toxic + 0.5) / (toxic + clean + 1) if toxic + clean else 0.0
        return Lexicon(intercept=math.log(share / (1 - share)) if share else -30.0)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    ranked = _count_entries(labelled).withColumn("weight", weight).where(F.col("weight") > MIN_WEIGHT)
    best = ranked.orderBy(F.desc(F.col("weight") * F.col("toxic")), "entry").limit(MAX_ENTRIES).collect()
    lexicon = Lexicon({r["entry"]: r["weight"] for r in best})
    lexicon.exceptions = _harmless_phrases(labelled, lexicon)

    def make():
        match = lexicon.matcher()
        return lambda texts: [[strength_of(*match(t)) for t in texts]]

    measured = add_columns(labelled, "strength double", make, keep=["label"]).collect()
    lexicon.slope, lexicon.intercept = _fit_curve(
        np.array([r["strength"] for r in measured]), np.array([r["label"] for r in measured], float)
    )
    return lexicon


def in_held_out_fold(doc_id: Column) -> Column:
    """A third of all documents, by checksum of their id; never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """About ``limit`` documents with toxicity labels outside the held-out fold (all, if fewer).

    A document counts as toxic if any of its label rows says so. The chosen
    labels are bounded by ``limit``, so they are broadcast and the texts stay
    where they are.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .where(~in_held_out_fold(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(known.count(), 1))) < limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def score(docs: DataFrame, lexicon: Lexicon, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with ``score`` (0 to 1) and ``predicted`` (1 from 0.7)."""

    def make():
        match = lexicon.matcher()

        def run(texts: list) -> list:
            scores = [lexicon.score(strength_of(*match(t))) for t in texts]
            return [scores, [int(s >= TOXIC_FROM) for s in scores]]

        return run

    return add_columns(docs, "score double, predicted int", make, keep=keep)


def keep_harmless(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic."""

    def make():
        match = lexicon.matcher()
        return lambda texts: [lexicon.score(strength_of(*match(t))) < TOXIC_FROM for t in texts]

    return where_text(docs, make)
