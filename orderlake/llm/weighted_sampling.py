"""Document fingerprints by consistent weighted sampling.

A document is a set of terms (runs of ``SHINGLE_WORDS`` words) weighted by how
often it holds them. For each of ``SAMPLES`` samples, a term draws gamma
variates from its own hash, the same in every document, and from them a value
that falls as the weight grows. The term with the smallest value, together with
the weight level it was drawn at, is the sample. Two documents agree on a
sample with a probability equal to the generalised Jaccard similarity of their
weighted terms, so the share of equal samples estimates it.

With W and V exponential, r = W + V is gamma(2, 1) and V / r is uniform, which
is what the sampling scheme asks for; the level of weight s is
t = floor((ln s + V) / r) and the value c * exp(-W - r * t) with c gamma(2, 1).
For weight 1, t is 0 and exp(-W) is the uniform number that W came from, so
most terms need no logarithm. All of it is Spark SQL arithmetic.

Texts with fewer words than a term has form one term; this holds for empty and
NULL texts too, so all of these have the same fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.scratch import stored

SAMPLES = 64
SHINGLE_WORDS = 5
#: Hexadecimal digits that a sample takes in the fingerprint.
DIGITS = 4
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Text characters that a task of the sampling stage should get.
TASK_CHARS = 6_000_000
#: Stands for a NULL id, which sorts before all others.
NO_ID = -(1 << 63)


def _sample(number: int, term: str = "_t", weight: str = "_n") -> Column:
    """Value of a term in sample ``number``, with an identity in the lowest 16 bits.

    The bits of one hash give three uniform numbers. With s = sqrt(2p), the
    quantile of c is close to 1 / (1 / s - 1 / 3) for the small values that win.
    """
    x = f"xxhash64({term}, {number})"
    uniform = lambda shift: f"((shiftrightunsigned({x}, {shift}) & 2097151L) + 0.5D)"
    u, v = f"({uniform(0)} / 2097152D)", f"({uniform(43)} / 2097152D)"
    c = f"(1D / (1024D / sqrt({uniform(21)}) - {1 / 3}D))"
    r = f"-ln({u} * {v})"
    t = f"floor((ln({weight}) - ln({v})) / ({r}))"
    value = f"{c} * {u} * if({weight} = 1, 1D, exp({r.removeprefix('-')} * {t}))"
    identity = f"shiftrightunsigned({x}, 42) + if({weight} = 1, 0L, {t} * 40503L)"
    return F.expr(f"shiftleft(cast({value} * 1099511627776D AS long), 16) | (({identity}) & 65535L)")


def signatures(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """(``keys``, ``fingerprint``) for each row of ``texts``; ``keys`` must identify the row.

    Where the rows are already partitioned by a subset of ``keys``, nothing is
    shuffled.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE), "")
    hashed = texts.select(*keys, F.transform(words, lambda w: F.xxhash64(w)).alias("_w"))
    first = F.explode(F.sequence(F.lit(0), F.greatest(F.size("_w") - SHINGLE_WORDS, F.lit(0))))
    placed = hashed.select(*keys, "_w", first.alias("_i"))
    term = F.xxhash64(*[F.get("_w", F.col("_i") + k) for k in range(SHINGLE_WORDS)])
    weighted = placed.select(*keys, term.alias("_t")).groupBy(*keys, "_t").agg(F.count(F.lit(1)).alias("_n"))
    smallest = weighted.groupBy(*keys).agg(
        *[F.min(_sample(i)).alias(f"_s{i}") for i in range(SAMPLES)]
    )
    digits = [F.expr(f"lpad(lower(hex(_s{i} & 65535L)), {DIGITS}, '0')") for i in range(SAMPLES)]
    return smallest.select(*keys, F.concat(*digits).alias("fingerprint"))


def likeness(a: str, b: str) -> Column:
    """Share of equal samples of two fingerprint columns."""
    return F.expr(
        f"size(filter(sequence(0, {SAMPLES - 1}), i -> substring({a}, {DIGITS} * i + 1, {DIGITS}) = "
        f"substring({b}, {DIGITS} * i + 1, {DIGITS}))) / {float(SAMPLES)}D"
    )


def successors(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``next_<column>`` for each column of ``order``; the last row is followed by the first.

    Rows are sorted in ranges. Only the first row of each range is looked at
    across ranges, one row per partition.
    """
    ranged = stored(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "successors"
    )
    inside = Window.partitionBy("_range").orderBy(*order)
    following = F.struct(*order)
    within = ranged.select("*", F.lead(following).over(inside).alias("_next"))
    firsts = ranged.groupBy("_range").agg(F.min(following).alias("_first"))
    ranges = Window.orderBy("_range")
    start = F.min("_first").over(Window.partitionBy(F.lit(0)))
    jumps = firsts.select("_range", F.coalesce(F.lead("_first").over(ranges), start).alias("_jump"))
    joined = within.join(F.broadcast(jumps), "_range").withColumn("_next", F.coalesce("_next", "_jump"))
    return joined.select(*rows.columns, *[F.col(f"_next.{c}").alias(f"next_{c}") for c in order])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare neighbours.

    In the edited text the second half gives way to the beginning of the next
    document by ``doc_id``. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and the
    likeness of ``fingerprint`` to the edited text's and to the next
    document's. A NULL id sorts first; rows that share an id are ordered by length.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("k")
    text = F.coalesce("text", F.lit(""))
    # Rows that share an id are told apart by length and hash, equal ones by a number.
    content = ["k", "n", "h"]
    row = [*content, "copy"]
    copy = F.row_number().over(Window.partitionBy(*content).orderBy("h"))
    sizes = docs.select(key, F.length(text).alias("n"), F.xxhash64(text).alias("h"))
    chars = sizes.agg(F.sum("n")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), chars // TASK_CHARS + 1)
    order = stored(successors(sizes.withColumn("copy", copy), row), "document-order")
    texts = docs.select(key, text.alias("text")).withColumns({"n": F.length("text"), "h": F.xxhash64("text")})
    # Of equal rows one is enough to join with, so each row meets one text, which stays where this shuffle put it.
    base = texts.repartition(tasks, *content).withColumn("copy", copy).where(F.col("copy") == 1).drop("copy")
    half = lambda n: F.floor(F.col(n) / 2).cast("int")
    before = order.select(*[F.col(c).alias(f"before_{c}") for c in row], *[F.col(f"next_{c}").alias(c) for c in content])
    beginnings = (
        base.join(before, content)
        .select(*[F.col(f"before_{c}").alias(c) for c in row], F.substring("text", F.lit(1), half("before_n")).alias("beginning"))
        .repartition(tasks, *content)
    )
    edited = F.concat(F.substring("text", F.lit(1), F.col("n") - half("n")), "beginning")
    pairs = base.join(beginnings, content).select(*row, "text", edited.alias("edited"))
    both = pairs.select(*row, F.posexplode(F.array("text", "edited")).alias("form", "text"))
    # Digits are shuffled and stored as bytes, which take half the space.
    prints = signatures(both, [*row, "form"]).withColumn("fingerprint", F.unhex("fingerprint"))
    side_by_side = prints.groupBy(*row).agg(
        F.max(F.when(F.col("form") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("form") == 1, F.col("fingerprint"))).alias("edited_fingerprint"),
    )
    digest = F.unhex(F.sha2(F.col("edited").cast("binary"), 256)).alias("edited_sha256")
    digests = pairs.select(*row, F.col("n").cast("long").alias("n_chars"), digest)
    result = stored(side_by_side.join(digests, row), "fingerprints")
    following = (
        result.select(*[F.col(c).alias(f"next_{c}") for c in row], F.col("fingerprint").alias("next_fingerprint"))
        .join(order, [f"next_{c}" for c in row])
        .select(*row, "next_fingerprint")
    )
    doc_id = F.nullif("k", F.lit(NO_ID)).cast(docs.schema["doc_id"].dataType).alias("doc_id")
    digits = {c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint")}
    return result.join(following, row).withColumns(digits).select(
        doc_id, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
