"""Every text operator against a plain version, and over odd and empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import byte_bpe, exchange, grammar_files, packing, quality_cascade, repeated_bytes, repeated_phrases
from orderlake.llm import resharding, simhash, toxicity, weighted_sampling
from orderlake.llm.batches import frees_memory
from orderlake.llm.tokenization import WordMemory


def tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_phrases_of_earlier_documents_go(docs, odd_docs, no_docs, rows):
    first: dict[tuple, int] = {}
    words = {r[0]: (r[1] or "").encode().split() for r in rows}
    phrases = {i: [tuple(w[k : k + 13]) for k in range(len(w) - 12)] for i, w in words.items()}
    for i, found in phrases.items():
        for p in found:
            first.setdefault(p, i)
    got = by_id(repeated_phrases.remove_repeats(docs), "text", "n_words", "n_removed", "kept")
    for i, w in words.items():
        gone = {j for k, p in enumerate(phrases[i]) if first[p] < i for j in range(k, k + 13)}
        text, n_words, n_removed, extra = got[i]
        assert (n_words, n_removed, extra) == (len(w), len(gone), "x")
        assert (text or "").encode().split() == [x for k, x in enumerate(w) if k not in gone]
    assert repeated_phrases.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeated_phrases.remove_repeats(no_docs, counts=()).collect() == []


def check_removed_bytes(got: dict, rows: list) -> None:
    seen: set[bytes] = set()
    for i, text, *_ in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(raw[k : k + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        assert got[i] == (len(raw), len(raw) - len(kept), spans, bytearray(kept))


def test_bytes_that_occurred_earlier_go(docs, odd_docs, no_docs, rows):
    check_removed_bytes(by_id(repeated_bytes.remove_repeats(docs), "n_bytes", "n_removed", "n_spans", "kept"), rows)
    assert repeated_bytes.remove_repeats(odd_docs).count() == odd_docs.count()
    assert repeated_bytes.remove_repeats(no_docs).collect() == []


def test_places_in_a_block_do_not_depend_on_the_order_of_its_rows():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh", k=rng.randint(0, 300))) for _ in range(40)]
    rows = [{"_key": k // 2, "_block": 0, "text": t or None} for k, t in enumerate(texts + texts[:20])]
    sent = lambda rows: repeated_bytes.Fragments(pa.Table.from_pylist(rows), "text").rows(0, 3).sort_by("_shard")
    assert sent(rows) == sent(rng.sample(rows, len(rows)))


def test_rows_without_an_id_are_spread_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(exchange, "BLOCK_CHARS", 1_000)
    docs = spark.createDataFrame([(None, f"{i} " * 50) for i in range(100)], "doc_id long, text string")
    assert exchange.Blocks(docs).texts.select("_block").distinct().count() > 5


def test_a_line_in_many_documents_is_not_compared_in_one_shard(spark, monkeypatch):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n))
    line = letters(130)
    # Made-up documents that share a line, with other text around it in each.
    rows = [(i, letters(90) + line + letters(90)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(exchange, "BLOCK_CHARS", 10_000)
    monkeypatch.setattr(repeated_bytes, "CROWD", 50)
    check_removed_bytes(by_id(repeated_bytes.remove_repeats(docs), "n_bytes", "n_removed", "n_spans", "kept"), rows)
    sent = repeated_bytes.recurring_fragments(exchange.Blocks(docs), "text")
    largest = max(r.n for r in sent.groupBy("_shard").agg(F.sum(F.length("texts")).alias("n")).collect())
    assert largest < 30_000  # the fragments around the line's commonest gram hold about 100,000 bytes


def test_simhash_components_match_all_pairs(docs, odd_docs, no_docs, rows):
    prints = {i: simhash.fingerprint(t, 3) for i, t, *_ in rows}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            best = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
            changed |= best != component[i]
            component[i] = best
    assert by_id(simhash.near_duplicates(docs, 3, 3), "component_id") == component
    kept = simhash.keep_one_of_each(odd_docs, 3, 3)
    assert kept.columns == odd_docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == len({simhash.fingerprint(t, 3) for t in texts}) and "other text" in texts and "no id" in texts
    assert simhash.keep_one_of_each(no_docs, 3, 3).collect() == []


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_planes_find_the_pairs_within_the_radius(radius):
    rng = random.Random(radius)
    base = [rng.getrandbits(64) for _ in range(4)]
    values = sorted({b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 4))) for b in base for _ in range(50)})
    left, right = simhash.links_in_runs(np.array(values, np.uint64), np.zeros(len(values), int), radius)
    assert all((values[i] ^ values[j]).bit_count() <= radius for i, j in zip(left, right))
    groups = {v: {v} for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= radius and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                groups.update(dict.fromkeys(groups[a], groups[a]))
    assert len(left) == len(values) - len({id(g) for g in groups.values()})


def test_byte_bpe_equals_the_library(docs, no_docs, rows):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.load(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    got = by_id(byte_bpe.encode(docs, path), "ids")
    for i, text, *_ in rows:
        assert got[i] == library.encode_ordinary(text or "")
        assert bpe.decode(np.array(got[i], np.int32)) == (text or "").encode()
    assert byte_bpe.encode(no_docs, path).collect() == []


def test_packed_pieces_hold_all_ids_without_gaps(docs, odd_docs, no_docs, rows):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    cut = packing.pieces(docs, path, 2, 128)
    packed = packing.layout(cut, 128).collect()
    ids: dict[int, list] = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length == len(r.ids) and r.kept == "x"
        ids[r.doc_id] += r.ids
    assert ids == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in rows}
    ends: Counter = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 128
    assert packing.sequences(packing.layout(cut, 128)).count() == len(ends)
    odd = packing.pieces(odd_docs, path, 2, 128)
    assert packing.layout(odd, 128).count() == odd.count()
    assert packing.layout(packing.pieces(no_docs, path, 2, 128), 128).collect() == []


@pytest.mark.parametrize("seed", range(6))
def test_bin_completion_reaches_the_best_packing(seed):
    rng = random.Random(seed)
    # Made-up pieces that fill 12 sequences exactly.
    lengths = []
    for _ in range(12):
        cuts = sorted(rng.sample(range(1, 100), rng.randint(0, 3)))
        lengths += np.diff([0, *cuts, 100]).tolist()
    patterns = packing.plan(dict(Counter(lengths)), 100)
    used = Counter(n for pattern, times in patterns for n in pattern for _ in range(times))
    assert used == Counter(lengths) and sum(t for _, t in patterns) == 12


def test_bin_completion_tries_other_exact_fillings():
    # Made-up pieces: 60+39+1 fills a sequence, but only 60+25+15, 58+39+3 and 56+43+1 fit into three.
    patterns = packing.plan(dict.fromkeys([60, 58, 56, 43, 39, 25, 15, 3, 1], 1), 100)
    assert sum(times for _, times in patterns) == 3


@pytest.mark.parametrize("seed", range(4))
def test_no_more_sequences_than_best_fit_decreasing(seed):
    rng = random.Random(seed)
    # Made-up pieces: more than half need a sequence of their own, as in a corpus of long documents.
    lengths = [rng.randint(100, 1_000) if rng.random() < 0.4 else rng.randint(500, 1_024) for _ in range(600)]
    spaces: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [s for s in spaces if s >= n]
        if fitting:
            spaces.remove(min(fitting))
        spaces.append(min(fitting, default=1_024) - n)
    assert sum(times for _, times in packing.best_fit(Counter(lengths), 1_024)) == len(spaces)
    patterns = packing.plan(dict(Counter(lengths)), 1_024)
    used = Counter(n for pattern, times in patterns for n in pattern for _ in range(times))
    assert used == Counter(lengths) and max(sum(p) for p, _ in patterns) <= 1_024
    assert sum(times for _, times in patterns) <= len(spaces)


def test_frequent_lengths_are_numbered_in_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_TOGETHER", 40)
    cut = spark.range(500).selectExpr("id AS doc_id", "0 AS piece", "if(id % 5 = 0, 3L, 5L) AS length", "id AS ids_crc32")
    packed = packing.layout(cut, 8).collect()
    spots = {(r.sequence_id, r.offset + k) for r in packed for k in range(r.length)}
    assert len(packed) == 500 and len(spots) == sum(r.length for r in packed)
    assert len({r.sequence_id for r in packed}) == 400


def test_long_pieces_are_numbered_in_smaller_parts(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED_TOKENS", 200)
    tables, create = [], spark.createDataFrame
    monkeypatch.setattr(spark, "createDataFrame", lambda rows, schema: tables.append(rows) or create(rows, schema))
    cut = spark.range(500).selectExpr("id AS doc_id", "0 AS piece", "if(id % 5 = 0, 1L, 8L) AS length", "id AS ids_crc32")
    packed = packing.layout(cut, 8).collect()
    spots = {(r.sequence_id, r.offset + k) for r in packed for k in range(r.length)}
    assert len(packed) == 500 and len(spots) == sum(r.length for r in packed)
    assert dict(tables[0]) == {1: 1, 8: 17}


def test_columns_with_the_names_of_results_give_way(docs):
    named = docs.selectExpr("doc_id", "text", "'x' AS length", "'y' AS ids", "'z' AS shard", "'u' AS unit", "'v' AS size")
    cut = packing.pieces(named, tokenizer_file("byte_bpe_50k.json"), 2, 128, with_ids=False)
    assert dict(cut.dtypes)["length"] == "bigint" and "ids" in cut.columns and cut.where("length > 0").count() > 0
    moved = resharding.rebalance(named, F.lit(0), 3)
    assert sorted(moved.columns) == ["doc_id", "ids", "length", "shard", "size", "text", "unit"]
    assert moved.where("shard BETWEEN 0 AND 2 AND unit = 'u'").count() == docs.count()


def test_a_sequence_may_hold_thousands_of_pieces():
    assert packing.plan({1: 10_000}, 4_096) == [((1,) * 4_096, 2), ((1,) * 1_808, 1)]


def test_token_files_round_trip(spark, docs, odd_docs, no_docs, rows):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in rows}
    files = grammar_files.new_path(docs)
    grammar_files.write(docs, files, path, 1, 49_408)
    got = by_id(grammar_files.read(spark, files), "ids", "start")
    starts = dict(zip(sorted(want), np.cumsum([0, *[len(want[i]) for i in sorted(want)]]).tolist()))
    assert got == {i: (ids, starts[i]) for i, ids in want.items()}
    for row in spark.read.parquet(files).collect():
        block = grammar_files.Block(row.asDict())
        for k, i in enumerate(row.doc_ids):
            n = len(want[i])
            assert block.document(k, n // 3, n // 2 + 1).tolist() == want[i][n // 3 : n // 2 + 1]
    for table in (odd_docs, no_docs):
        files = grammar_files.new_path(table)
        grammar_files.write(table, files, path, 1, 49_408)
        assert grammar_files.read(spark, files).count() == table.count()


def test_columns_of_words_are_encoded_as_by_the_tokenizer():
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = ["", None, " \n", "  Two  words!! ", "it's 'twas", "\u00c9t\u00e9 e\u0301 STRASSE stra\u00dfe", "a\x1cb\x0bc", "<|endoftext|> 12a"]
    ids, n_ids = WordMemory(path, True).encode_words(pa.array(texts), 1)
    got = np.split(ids, np.cumsum(n_ids)[:-1])
    assert [g.tolist() for g in got] == [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def test_blocks_expand_each_rule_once_for_all_documents(monkeypatch):
    rng = np.random.default_rng(5)
    n_ids = rng.integers(1, 90, 60)
    ids, owner = rng.integers(0, 5, n_ids.sum()).astype(np.uint32), np.repeat(np.arange(60), n_ids)
    left, right, symbols, kept = grammar_files.compress(ids, owner, 10)
    lengths = grammar_files.expansion_lengths(left, right, 10)
    row = {k: v.astype(np.uint32).tobytes() for k, v in {"left": left, "right": right, "expansion": lengths, "symbols": symbols}.items()}
    starts = np.searchsorted(kept, np.arange(60)).tolist()
    block = grammar_files.Block(row | {"first_rule": 10, "n_ids": n_ids.tolist(), "starts": starts})
    expand, calls = grammar_files.expand, []
    monkeypatch.setattr(grammar_files, "expand", lambda *a: calls.append(1) or expand(*a))
    together = [d.tolist() for d in block.documents()]
    assert len(calls) == 1
    assert together == [block.document(k).tolist() for k in range(60)] == [ids[owner == k].tolist() for k in range(60)]


def test_no_frequent_pair_of_ids_is_left():
    rng = np.random.default_rng(4)
    passage = rng.integers(0, 1_000, 700)
    ids = np.concatenate([*[passage] * 20, np.full(999, 5), rng.integers(0, 1_000, 500)])
    owner = np.repeat([0, 1], [len(ids) // 2, len(ids) - len(ids) // 2])
    left, right, symbols, owner = grammar_files.compress(ids, owner, 1_000)
    assert grammar_files.expand(symbols, left, right, 1_000).tolist() == ids.tolist()
    pairs = Counter((a, b) for a, b, c, d in zip(symbols, symbols[1:], owner, owner[1:]) if c == d)
    assert max(pairs.values()) < 8


def test_shards_are_even_and_slots_have_no_gaps(docs, odd_docs, no_docs):
    for table in (docs, odd_docs):
        small = table.where(F.length(F.coalesce("text", F.lit(""))) < 20_000)
        placed = resharding.rebalance(small, F.pmod(F.xxhash64("lang"), F.lit(3)), 3)
        rows = resharding.slots(placed, ["doc_id", "text"]).collect()
        assert len(rows) == small.count()
        sizes = Counter()
        for r in rows:
            assert r["size"] == len((r.text or "").encode()) + 1
            sizes[r.shard] += r["size"]
        assert max(sizes.values()) - min(sizes.values()) <= max(r["size"] for r in rows)
        for shard in sizes:
            assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert resharding.rebalance(no_docs, F.lit(0), 3).collect() == []


def test_flow_moves_the_fewest_bytes():
    flow = resharding.min_cost_flow({0: 70, 1: 20, 2: 10}, {0: 34, 1: 33, 2: 33}, lambda i, j: float(i != j))
    assert sum(n for (i, j), n in flow.items() if i != j) == 36
    # A dear way is taken back once a cheaper combination is found.
    dear = {(0, 0): 1, (0, 1): 2, (1, 0): 1, (1, 1): 9}
    assert resharding.min_cost_flow({0: 5, 1: 5}, {0: 5, 1: 5}, lambda i, j: dear[i, j]) == {(0, 1): 5, (1, 0): 5}


def test_fingerprints_are_stored_as_bytes(docs, monkeypatch):
    kept, stored = {}, weighted_sampling.stored
    monkeypatch.setattr(weighted_sampling, "stored", lambda df, purpose: kept.setdefault(purpose, stored(df, purpose)))
    weighted_sampling.compare_with_edits(docs.limit(5))
    types = dict(kept["fingerprints"].dtypes)
    assert {types[c] for c in ("fingerprint", "edited_fingerprint", "edited_sha256")} == {"binary"}


def test_finished_tasks_return_their_memory():
    def resident_mb() -> int:
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGESIZE") >> 20

    pinned = []

    def run(batches):
        held = [np.ones(10_000) for _ in range(5_000)]
        pinned.append(np.ones(1_000))  # outlives the task at the end of the heap
        yield resident_mb() + 0 * len(held)

    [full] = frees_memory(run)(iter(()))
    assert resident_mb() < full - 300


def test_quality_counts_and_order(docs, odd_docs, no_docs, rows):
    got = by_id(quality_cascade.quality_report(docs), "n_words", "n_repeat_words", "n_dup_lines", "base_failed", "kept")
    for i, text, *_ in rows:
        w = (text or "").encode().split()
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        counts = Counter(windows)
        covered = {j for k, p in enumerate(windows) if counts[p] > 1 for j in range(k, k + 5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
        failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        assert got[i][:4] == (len(w), len(covered), len(lines) - len(set(lines)), failed)
        assert not (failed and got[i][4])
    backwards = list(quality_cascade.RULES)[::-1]
    kept = quality_cascade.keep_good(odd_docs, order=backwards)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} - {120, None} == {i for i, g in got.items() if g[4]} - {120}
    assert quality_cascade.keep_good(no_docs).collect() == []


def test_toxicity_is_learned_and_survives_disguise(spark, docs, no_docs):
    rng = random.Random(2)
    # Made-up texts; "blorgface" plays the insult, harmless in "saint blorgface".
    plain = lambda: " ".join(rng.choices("alpha beta gamma delta omega sigma kappa".split(), k=40))
    learned = [(f"{plain()} blorgface {plain()} blorgface", 1) for _ in range(60)]
    learned += [(plain(), 0) for _ in range(100)] + [(f"{plain()} saint blorgface {plain()}", 0) for _ in range(6)]
    lexicon = toxicity.learn(spark.createDataFrame(learned, "text string, label int"))
    assert " saint blorgface " in lexicon.exceptions
    cases = [f"{plain()} BL0RGFACE you blоrgf4ce", f"{plain()} saint blorgface", plain(), "", None]
    scored = toxicity.score(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string"), lexicon)
    assert by_id(scored, "predicted") == {0: 1, 1: 0, 2: 0, 3: 0, 4: 0}
    assert toxicity.score(docs, lexicon).count() == docs.count()
    nothing = toxicity.learn(spark.createDataFrame([], "text string, label int"))
    assert toxicity.keep_harmless(docs, nothing).count() == docs.count()
    assert toxicity.keep_harmless(no_docs, nothing).collect() == []


def test_checksums_of_pieces_are_of_their_ids(docs):
    for r in packing.pieces(docs, tokenizer_file("byte_bpe_50k.json"), 2, 64).limit(50).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, np.uint32).tobytes())
