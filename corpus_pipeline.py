"""From raw documents to training sequences, in five stages.

``STAGES`` lists (name, function). Each function takes (spark, docs,
source_dir), where ``docs`` is what the stage before it kept, and returns the
table for the next one: all but the last keep the columns of ``documents``.
``run`` writes the result of every stage to the session's shared scratch folder
and reads it back, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import packing, quality_cascade, repeated_phrases, simhash, toxicity
from orderlake.llm.batches import read_table
from orderlake.llm.jobs import SEQUENCE_TOKENS, tokenizer_file
from orderlake.sources.scratch import stored


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_cascade.keep_good(docs)


def harmless(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents not predicted toxic by a lexicon learned from the labels of ``source_dir``."""
    labels = read_table(spark, source_dir, "labels")
    return toxicity.keep_harmless(docs, toxicity.learn(toxicity.labelled_sample(docs, labels)))


def near_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose SimHashes over three-word shingles link at three bits or fewer."""
    return simhash.keep_one_of_each(docs, shingle_words=3, radius=3)


def phrase_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the phrases of 13 words that an earlier one holds."""
    cut = repeated_phrases.remove_repeats(docs, counts=())
    if "n_chars" not in cut.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of every document piece with its place in sequences of 1,024 tokens."""
    cut = packing.pieces(docs, tokenizer_file("byte_bpe_50k.json"), 2, SEQUENCE_TOKENS, keep=["doc_id"])
    return packing.layout(cut, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", harmless),
    ("near-duplicates", near_dedup),
    ("repeated phrases", phrase_dedup),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
