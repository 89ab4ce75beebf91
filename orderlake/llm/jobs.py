"""The operators applied to the ``documents`` table of a source folder.

Every job takes (spark, source_dir), reads the whole table and returns one row
per document or piece. Tokenizer files are found in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
import string
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    byte_bpe,
    grammar_files,
    merkle_manifest,
    packing,
    piece_bpe,
    quality_cascade,
    repeated_bytes,
    repeated_phrases,
    resharding,
    simhash,
    token_alignment,
    toxicity,
    weighted_sampling,
)
from orderlake.llm.batches import add_columns, read_table
from orderlake.sources.scratch import stored

SEQUENCE_TOKENS = 1024
SHARDS = 16


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted fingerprints of every text, compared with an edited form and with the next document."""
    return weighted_sampling.compare_with_edits(read_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 1,024 tokens."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    cut = packing.pieces(docs, tokenizer_file("byte_bpe_50k.json"), 2, SEQUENCE_TOKENS, with_ids=False)
    return packing.layout(cut, SEQUENCE_TOKENS)


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents moved from one shard per hash of their source to 16 shards of equal bytes."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    old = F.pmod(F.xxhash64("source"), F.lit(SHARDS))
    rows = resharding.rebalance(docs, old, SHARDS).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "shard"
    )
    return resharding.slots(rows, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from labels outside the held-out fold."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    lexicon = toxicity.learn(toxicity.labelled_sample(docs, read_table(spark, source_dir, "labels")))
    scored = toxicity.score(docs, lexicon, keep=["doc_id"])
    return scored.select("doc_id", toxicity.in_held_out_fold(F.col("doc_id")).alias("held_out"), "score", "predicted")


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash of every document over three-word shingles, and its component at up to three differing bits."""
    found = simhash.near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=3, radius=3)
    return found.select("doc_id", simhash.hexadecimal().alias("fingerprint"), "component_id")


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")

    def run(texts: list) -> list:
        bpe = byte_bpe.load(path)
        rows = [
            (
                len(ids),
                hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(),
                hashlib.sha256(bpe.decode(ids)).hexdigest(),
            )
            for ids in bpe.encode(texts)
        ]
        return list(zip(*rows))

    docs = read_table(spark, source_dir, "documents")
    return add_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda: run, keep=["doc_id"])


def compressed_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document written to grammar-compressed token files and read back from them."""
    docs = read_table(spark, source_dir, "documents")
    path = grammar_files.new_path(docs)
    grammar_files.write(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1, vocabulary=49_408)
    return grammar_files.read(spark, path, lambda ids: zlib.crc32(ids.tobytes()), "ids_crc32 long")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality cascade's verdict on every document, with the counts behind it."""
    return quality_cascade.quality_report(read_table(spark, source_dir, "documents"), keep=["doc_id"])


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document after phrases of 13 words that an earlier one holds are cut, as a digest."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return repeated_phrases.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256")
    )


def documents_without_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document after strings of 100 bytes that occur earlier are cut, as a digest."""
    kept = repeated_bytes.remove_repeats(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def piece_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests."""
    path = tokenizer_file("piece_bpe_32k.model")

    def run(texts: list) -> list:
        bpe = piece_bpe.load(path)
        rows = [
            (
                len(ids),
                hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(),
                hashlib.sha256(bpe.decode(ids).encode()).hexdigest(),
            )
            for ids in bpe.encode(texts)
        ]
        return list(zip(*rows))

    docs = read_table(spark, source_dir, "documents")
    return add_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda: run, keep=["doc_id"])


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how frequent the linked pairs are."""
    docs = read_table(spark, source_dir, "documents")
    tokenizers = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align(docs, *tokenizers, keep=["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return token_alignment.count_links(aligned, token_alignment.vocabulary_sizes(*tokenizers))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Merkle path of every document, tried with a changed text on a fifth of them."""
    docs = read_table(spark, source_dir, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    digest = lambda text: merkle_manifest.digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    leaves = docs.select(
        "doc_id", "source", digest(F.col("text")).alias("leaf"), F.when(changed, digest(lower)).alias("changed_leaf")
    )
    found = merkle_manifest.manifest(leaves, "source", ["doc_id"]).withColumn(
        "folded_root", merkle_manifest.folded(F.coalesce("changed_leaf", "leaf"), F.col("witness"))
    )
    return found.select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.witness_digest(F.col("witness")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
