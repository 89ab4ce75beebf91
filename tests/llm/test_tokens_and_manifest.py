"""Encoding, alignment and the Merkle manifest against the libraries and plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlake.llm import jobs, merkle_manifest, piece_bpe, token_alignment

SHA = lambda text: hashlib.sha256(text.encode()).hexdigest()


def tokenizer_file(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def texts() -> list[str]:
    rng = random.Random(7)
    alphabets = (" ", "a ", "ethains ", "el' \n.", "日本é 🙂x ｆ", "▁ a", "019 .", "aA eE.tT,", "　 \xa0a\n\t", "don't 's ")
    made = ["".join(rng.choices(a, k=rng.randint(0, 40))) for a in alphabets for _ in range(300)]
    return [*made, "<s> </s> <|endoftext|>", "<0x41>", " " * 70, "日" * 3_000, "x" * 20_000]


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory) -> str:
    """The made-up documents as the table of a source folder."""
    path = str(tmp_path_factory.mktemp("source"))
    docs.select("doc_id", "text", "lang", F.col("kept").alias("source"), F.length("text").cast("long").alias("n_chars")).withColumn(
        "source", F.when(F.col("doc_id") % 70 != 0, F.when(F.col("doc_id") < 60, "é").otherwise("web"))
    ).write.parquet(f"{path}/documents.parquet")
    return path


def test_pieces_equal_the_library(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    library, own = SentencePieceProcessor(model_file=path), piece_bpe.load(path)
    pieces = random.Random(2).choices(list(own.ids), k=40_000)
    tried = texts() + ["".join(pieces[k : k + 4]) for k in range(0, len(pieces), 4)]
    assert [x.tolist() for x in own.encode(tried)] == library.encode(tried)


def test_piece_round_trip(spark, docs, odd_docs, no_docs, rows, folder):
    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    back = piece_bpe.decode(piece_bpe.encode(docs, path, keep=["doc_id"]), path)
    assert {r.doc_id: r.text for r in back.collect()} == {r[0]: r[1] or "" for r in rows}
    assert piece_bpe.encode(odd_docs, path).count() == odd_docs.count()
    assert piece_bpe.encode(no_docs, path).collect() == []
    for r in jobs.piece_bpe_round_trip(spark, folder).collect():
        text = next(t for i, t, *_ in rows if i == r.doc_id) or ""
        ids = library.encode(text)
        assert tuple(r)[1:] == (len(ids), SHA(",".join(map(str, ids))), SHA(library.decode(ids)))


def plain_groups(text: str | None, a: Tokenizer, b: SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """Groups of ids between the bytes where both tokenizers end a token, from the tokens' bytes alone."""
    if not text:
        return []
    value = token_alignment.byte_values()
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(value[c] for c in a.id_to_token(i)) for i in ids[0]]
    bytes_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]
    if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return []
    ends = [list(accumulate(map(len, x))) for x in (bytes_a, bytes_b)]
    common = sorted({*ends[0]} & {*ends[1]})
    return [
        tuple([i for i, end in zip(x, e) if start < end <= stop] for x, e in zip(ids, ends))
        for start, stop in zip([0, *common], common)
    ]


def written(groups: list) -> str:
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)


def test_alignment_equals_a_plain_version():
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligner = token_alignment.load(*files)
    tried = [t for t in texts() if len(t) < 200]
    for text, (groups, links, n_a, n_b) in zip(tried, aligner(tried)):
        want = plain_groups(text, aligner.a, aligner.b)
        assert groups == written(want), text
        assert (len(links) // aligner.link.itemsize, n_a, n_b) == (len(want), sum(len(g[0]) for g in want), sum(len(g[1]) for g in want))


def test_links_are_counted_over_all_documents(spark, odd_docs, no_docs, rows, folder, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 5_000)
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligner = token_alignment.load(*files)
    short = [r for r in rows if len(r[1] or "") < 20_000]
    groups = {i: plain_groups(t, aligner.a, aligner.b) for i, t, *_ in short}
    spark.createDataFrame([(i, t) for i, t, *_ in short], "doc_id long, text string").write.mode("overwrite").parquet(
        f"{folder}/short/documents.parquet"
    )
    pairs = Counter((a[-1], b[-1]) for g in groups.values() for a, b in g)
    best: dict[int, int] = {}
    for (_, b), n in pairs.items():
        best[b] = max(n, best.get(b, 0))
    got = {r.doc_id: r for r in jobs.aligned_tokens(spark, f"{folder}/short").collect()}
    assert got.keys() == groups.keys()
    for i, g in groups.items():
        counts = [(pairs[a[-1], b[-1]], best[b[-1]]) for a, b in g]
        want = (len(g), len(g), sum(n == m for n, m in counts), sum(n for n, _ in counts), SHA(written(g)) if g else "")
        r = got[i]
        assert (r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == want
    for df in (odd_docs, no_docs):
        aligned = token_alignment.align(df, *files)
        assert token_alignment.count_links(aligned, token_alignment.vocabulary_sizes(*files)).count() == df.count()


def plain_tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The root and the siblings of every leaf, level by level."""
    beside, under = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        runs = [range(k, min(k + 16, len(digests))) for k in range(0, len(digests), 16)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    beside[leaf] += [digests[j] for j in run if j != k]
        digests, under = [SHA("".join(digests[k] for k in run)) for run in runs], [[x for k in run for x in under[k]] for run in runs]
    return digests[0], beside


def check_manifest(got: list, leaves: list[tuple]) -> None:
    """``leaves``: (group, key, leaf), in order."""
    groups: dict = {}
    for group, key, leaf in leaves:
        groups.setdefault(group, []).append((key, leaf))
    trees = {g: plain_tree([leaf for _, leaf in found]) for g, found in groups.items()}
    root, above = plain_tree([trees[g][0] for g in groups])
    want = {}
    for k, (g, found) in enumerate(groups.items()):
        for (key, leaf), beside in zip(found, trees[g][1]):
            want[key] = (leaf, trees[g][0], root, SHA("".join(beside + above[k])))
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want


@pytest.mark.parametrize("block_levels", [1, 3])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, block_levels):
    """Groups of one leaf, of full and of broken subtrees, over one and several rounds of blocks."""
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 16**block_levels)
    sizes = {None: 3, "a": 1, "b": 16, "c": 17, "d": 256, "e": 273, "f": 4_097, **{f"x{k:02}": 1 for k in range(30)}}
    leaves = [(g, 10_000 * k + i, SHA(f"{g} {i}")) for k, (g, n) in enumerate(sizes.items()) for i in range(n)]
    df = spark.createDataFrame(leaves, "source string, doc_id long, leaf string").repartition(5)
    found = merkle_manifest.manifest(df, "source", ["doc_id"])
    rows = found.select(
        "*", merkle_manifest.witness_digest(F.col("witness")).alias("proof_sha256"),
        merkle_manifest.folded(F.col("leaf"), F.col("witness")).alias("folded"),
    ).drop("witness").collect()
    assert all(r.folded == r.root for r in rows)
    check_manifest(rows, leaves)


def test_document_manifest_finds_changed_texts(spark, odd_docs, no_docs, rows, folder):
    docs = sorted(spark.read.parquet(f"{folder}/documents.parquet").collect(), key=lambda r: ((r.source or "").encode(), r.doc_id))
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: SHA("".join(map(value, (r.doc_id, r.source, r.lang, r.n_chars, text))))
    got = jobs.document_manifest(spark, folder).collect()
    check_manifest(got, [(r.source, r.doc_id, leaf(r, r.text)) for r in docs])
    lower = {r.doc_id: "".join(c.lower() if "A" <= c <= "Z" else c for c in r.text or "") != (r.text or "") for r in docs}
    assert {r.doc_id: r.verified for r in got} == {i: zlib.crc32(str(i).encode()) % 5 != 0 or not changed for i, changed in lower.items()}
    for df in (odd_docs, no_docs):
        leaves = df.withColumn("leaf", merkle_manifest.digest(F.col("text"))).withColumn("root", F.lit("replaced"))
        assert merkle_manifest.manifest(leaves, "lang", ["doc_id"]).count() == df.count()
