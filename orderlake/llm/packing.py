"""Packing documents into sequences of a fixed number of tokens.

``pieces`` tokenizes the documents and cuts those longer than a sequence.
``layout`` then fills sequences by bin completion. Only the number of pieces of
each length matters for the plan, so the driver plans with at most ``capacity``
counts, whatever the size of the corpus:

* the best-fit decreasing plan is the first to beat;
* take the longest remaining length and enumerate the undominated fillings of
  the space beside it, exact ones first, each only when it is needed;
* a filling is used as many times as its lengths last;
* a branch ends when the space it has wasted already costs as many sequences
  as the best plan so far.

The search stops at a plan that meets the lower bound, or after
``SEARCH_STEPS``. In the second case a few sequences at a time are emptied and
completed again, which gathers wasted space until it makes up a sequence.
Pieces are then numbered within their length and take the places of the plan in
that order.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import add_columns
from orderlake.llm.tokenization import load
from orderlake.sources.scratch import stored

SEARCH_STEPS = 20_000
#: Fillings that are looked at and put in order together.
LOOKED_AT = 400
#: How often a few sequences are completed again, and how many at most.
REPACKINGS = 6_000
REPACKED = 11
#: Pieces of one length that are numbered together.
NUMBERED_TOGETHER = 500_000
#: Tokens that these may hold: their ids are sorted with them.
NUMBERED_TOKENS = 8_000_000
PIECE_FIELDS = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long", "ids": "array<int>"}


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; all but the first are as long as a sequence."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    starts = [0, *range(first, n_tokens, capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], n_tokens])]


def pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep: list[str] | None = None, with_ids: bool = True
) -> DataFrame:
    """One row per piece of each document, stored, with its token ids and their checksum.

    A NULL or empty text is one piece that holds the end id. The columns are
    those of ``keep`` (default: all but the text), ``piece``, ``start``,
    ``length``, ``ids_crc32`` and, unless ``with_ids`` is false, ``ids``. They
    take the place of columns of ``docs`` with the same names.
    """
    names = [name for name in PIECE_FIELDS if with_ids or name != "ids"]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("text", *names)]
    fields = f"pieces array<struct<{','.join(f'{name}:{PIECE_FIELDS[name]}' for name in names)}>>"

    def make():
        memory = load(tokenizer, False)

        def run(texts: list) -> list:
            return [
                [
                    [
                        {
                            "piece": k, "start": start, "length": length,
                            "ids_crc32": zlib.crc32(ids[start : start + length].tobytes()),
                        }
                        | ({"ids": ids[start : start + length].view(np.int32)} if with_ids else {})
                        for k, (start, length) in enumerate(cut(len(ids), capacity))
                    ]
                    for ids in memory.encode(texts, end_id)
                ]
            ]

        return run

    rows = add_columns(docs, fields, make, keep=keep)
    return stored(rows.select(*keep, F.inline("pieces")), "pieces")


def fillings(space: int, counts: dict[int, int], longest: int) -> Iterator[tuple[int, ...] | None]:
    """Fillings of ``space`` beside a piece of ``longest``, with the lengths in ``counts``.

    A filling to which a remaining piece could be added is dominated, and so
    are all that share their first pieces with one whose rest is a single piece
    that leaves no space. All others come one by one: exact ones as they are
    found, beginning with the longest pieces, and after every ``LOOKED_AT``
    fillings the inexact ones among these, fullest first, or None if there is
    none. ``counts`` may change between two fillings if it is as before when
    the next one is asked for.
    """
    used = Counter({longest: 1})
    lengths = sorted((n for n, c in counts.items() if n <= space and c > used[n]), reverse=True)
    inexact: list[tuple[int, tuple[int, ...]]] = []
    best_fit = lambda: [f for _, f in sorted(inexact, key=lambda x: (x[0], tuple(-n for n in x[1])))]
    chosen: list[int] = []  # places in ``lengths``, ascending
    left, at, entered, looked = space, 0, True, 0
    while True:
        following = None
        if entered and counts.get(left, 0) > used[left]:  # one piece fills the rest: nothing else can do better
            if not chosen or left <= lengths[chosen[-1]]:  # else it came with the longer piece first
                yield (*[lengths[i] for i in chosen], left)
            if not chosen:
                return
            looked += 1
        else:
            at = max(at, bisect_left(lengths, -left, key=lambda n: -n))
            following = next((i for i in range(at, len(lengths)) if used[lengths[i]] < counts[lengths[i]]), None)
            if following is None and entered:
                shortest = next((n for n in reversed(lengths) if used[n] < counts[n]), space + 1)
                if shortest > left:
                    inexact.append((left, tuple(lengths[i] for i in chosen)))
                looked += 1
        if looked == LOOKED_AT:
            yield from best_fit() or [None]
            inexact.clear()
            looked = 0
        if following is not None:
            chosen.append(following)
            used[lengths[following]] += 1
            left, at, entered = left - lengths[following], following, True
        elif chosen:
            last = chosen.pop()
            used[lengths[last]] -= 1
            left, at, entered = left + lengths[last], last + 1, False
        else:
            break
    yield from best_fit()


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """The plan that puts every piece, longest first, where it leaves the least space."""
    open_spaces: list[int] = []
    by_space: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(space: int, pattern: tuple[int, ...], times: int) -> None:
        if times and pattern:
            if space not in by_space:
                insort(open_spaces, space)
            by_space.setdefault(space, []).append((pattern, times))

    for n in sorted(counts, reverse=True):
        left = counts[n]
        while left:
            at = bisect_left(open_spaces, n)
            space, pattern, times = capacity, (), left
            if at < len(open_spaces):
                space = open_spaces[at]
                pattern, times = by_space[space].pop()
                if not by_space[space]:
                    del by_space[space], open_spaces[at]
            each = min(space // n, left)
            filled = min(times, left // each)
            left -= filled * each
            put(space - n * each, pattern + (n,) * each, filled)
            put(space, pattern, times - filled)
    return [group for space in open_spaces for group in by_space[space]]


def completed(lengths: Counter, capacity: int) -> list[tuple[int, ...]]:
    """Sequences for a few pieces: the longest one left takes its first undominated filling, and so on."""
    found = []
    while lengths:
        longest = max(lengths)
        rest = next((f for f in fillings(capacity - longest, lengths, longest) if f is not None), ())
        found.append((longest, *rest))
        for n in found[-1]:
            lengths[n] -= 1
            if not lengths[n]:
                del lengths[n]
    return found


def repacked(patterns: list[tuple[tuple[int, ...], int]], capacity: int, bound: int) -> list[tuple[tuple[int, ...], int]]:
    """The plan ``patterns`` after wasted space was gathered in few sequences, which then may fall away.

    The emptiest sequence and some others, emptier ones more often, are
    completed again. The result stays if its spaces have a larger or equal sum
    of squares, so the plan never needs more sequences than before. It ends
    with ``bound`` sequences or after ``REPACKINGS``.
    """
    times: Counter = Counter()
    for pattern, n in patterns:
        times[pattern] += n
    used = sum(times.values())
    by_fill = sorted((sum(pattern), pattern) for pattern in times)
    choice = random.Random(0)
    gathered = lambda group, size: sum((capacity - sum(p)) ** 2 for p in group) + (size - len(group)) * capacity**2
    for _ in range(REPACKINGS):
        if used <= bound:
            break
        others = {int(len(by_fill) * choice.random() ** 3) for _ in range(choice.randrange(1, REPACKED))}
        old = [by_fill[i][1] for i in {0} | others]
        new = completed(Counter(n for pattern in old for n in pattern), capacity)
        if gathered(new, len(old)) < gathered(old, len(old)):
            continue
        used += len(new) - len(old)
        for pattern in old:
            times[pattern] -= 1
            if not times[pattern]:
                del times[pattern], by_fill[bisect_left(by_fill, (sum(pattern), pattern))]
        for pattern in new:
            if pattern not in times:
                insort(by_fill, (sum(pattern), pattern))
            times[pattern] += 1
    return list(times.items())


def plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how many sequences use each, for ``counts`` pieces of each length."""
    total = sum(n * c for n, c in counts.items())
    bound = -(-total // capacity)
    left = {n: c for n, c in counts.items() if c}
    best = best_fit(left, capacity)
    used = sum(times for _, times in best)
    if used == bound:
        return best
    allowed = (used - 1) * capacity - total  # tokens that a better plan may waste

    def branches() -> Iterator[tuple[tuple[int, ...], int]]:
        """Fillings for the longest piece and how often each can be used; 0 times: none found yet."""
        longest = max(left)
        for rest in fillings(capacity - longest, left, longest):
            pattern = (longest, *(rest or ()))
            yield pattern, 0 if rest is None else min(left[n] // k for n, k in Counter(pattern).items())

    steps, path, wasted = 0, [], 0
    stack = [branches()]
    while stack:
        step = None if steps >= SEARCH_STEPS else next(stack[-1], None)
        steps += 1
        if step is None:
            stack.pop()
            if path:
                pattern, times = path.pop()
                wasted -= (capacity - sum(pattern)) * times
                for n in pattern:
                    left[n] = left.get(n, 0) + times
            continue
        pattern, times = step
        waste = (capacity - sum(pattern)) * times
        if not times or wasted + waste > allowed:
            continue
        for n in pattern:
            left[n] -= times
        for n in set(pattern):
            if not left[n]:
                del left[n]
        path.append(step)
        wasted += waste
        if left:
            stack.append(branches())
            continue
        best = list(path)
        used = sum(t for _, t in best)
        if used == bound:
            return best
        allowed = (used - 1) * capacity - total
        stack.append(iter(()))
    return best if steps < SEARCH_STEPS else repacked(best, capacity, bound)


def places(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, list[tuple[int, int, int]]]:
    """For each length, (first number, first sequence, offset) of its runs of places."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    taken: Counter = Counter()
    sequence = 0
    for pattern, times in patterns:
        offset = 0
        for n in pattern:
            found.setdefault(n, []).append((taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    return found


def layout(cut_pieces: DataFrame, capacity: int) -> DataFrame:
    """``cut_pieces`` with ``sequence_id`` and ``offset``, the place of each piece.

    Pieces are numbered within salted parts of a length, so a frequent length
    is spread over tasks. The tables sent to all tasks have a row for each
    length, and one more for every ``NUMBERED_TOGETHER`` pieces or
    ``NUMBERED_TOKENS`` tokens.
    """
    spark = cut_pieces.sparkSession
    count = F.count(F.lit(1)).alias("n")
    per_length = {r["length"]: r["n"] for r in cut_pieces.groupBy("length").agg(count).collect()}
    salts = {n: max(c // NUMBERED_TOGETHER, n * c // NUMBERED_TOKENS) + 1 for n, c in per_length.items()}
    salts_table = spark.createDataFrame(list(salts.items()), "length long, _salts long")
    salted = cut_pieces.join(F.broadcast(salts_table), "length").withColumn(
        "_salt", F.pmod(F.xxhash64("ids_crc32", "doc_id", "piece"), "_salts")
    )
    parts = [(n, 0, per_length[n]) for n, k in salts.items() if k == 1]
    if len(parts) < len(salts):
        parts += salted.where("_salts > 1").groupBy("length", "_salt").agg(count).collect()
    numbered_before: Counter = Counter()
    firsts = []
    for length, salt, n in sorted(parts):
        firsts.append((length, salt, numbered_before[length]))
        numbered_before[length] += n
    runs = places(plan(per_length, capacity))
    firsts_table = spark.createDataFrame(firsts, "length long, _salt long, _first long")
    runs_table = spark.createDataFrame(
        list(runs.items()), "length long, _runs array<struct<number:long,sequence:long,offset:long>>"
    )
    inside = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    numbered = (
        salted.withColumn("_number", F.row_number().over(inside) - 1)
        .join(F.broadcast(firsts_table), ["length", "_salt"])
        .withColumn("_number", F.col("_number") + F.col("_first"))
        .join(F.broadcast(runs_table), "length")
    )
    run = F.array_max(F.filter("_runs", lambda x: x["number"] <= F.col("_number")))
    return numbered.withColumn("_run", run).select(
        *cut_pieces.columns,
        (F.col("_run.sequence") + F.col("_number") - F.col("_run.number")).alias("sequence_id"),
        F.col("_run.offset").alias("offset"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """(``sequence_id``, ``ids``): the token ids of each sequence, from pieces that have a place."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(ordered.alias("p")).select("sequence_id", F.flatten("p.ids").alias("ids"))
