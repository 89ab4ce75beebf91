"""Order-dependent computations without funnelling data into one task.

Spark's window functions without ``PARTITION BY`` move every row into a
single partition. The helpers here keep such work distributed:

* ``prefix_sums`` range-partitions the rows on the ordering, sums within
  each range, and adds the totals of all earlier ranges, which form a
  table with one row per partition (a proven small size, broadcast);
* ``descending_rank`` reduces rows to their distinct values first and
  ranks those with ``prefix_sums``;
* ``top_k_with_ties`` ranks within salted sub-groups before the final
  per-group ranking, so a group holding a large share of rows is split
  across tasks while the result stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import checkpoint_dir


def prefix_sums(
    df: DataFrame,
    order_by: list[Column],
    sums: dict[str, str],
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums ``{output: input}`` in the order ``order_by``.

    Rows must be unique in the ordering (ties would be split arbitrarily).
    The range-partitioned input is checkpointed so that the per-range sums
    and the range offsets are computed from the same partitioning.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ranged = df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()).checkpoint()
    upto = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    within = ranged.select(
        "*", *[F.coalesce(F.sum(src).over(upto), F.lit(0)).alias(f"_in_{out}") for out, src in sums.items()]
    )
    totals = ranged.groupBy("_range").agg(*[F.sum(src).alias(f"_total_{out}") for out, src in sums.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        *[F.coalesce(F.sum(f"_total_{out}").over(before), F.lit(0)).alias(f"_off_{out}") for out in sums],
    )
    joined = within.join(F.broadcast(offsets), "_range")
    return joined.select(
        *df.columns, *[(F.col(f"_in_{out}") + F.col(f"_off_{out}")).alias(out) for out in sums]
    )


def descending_rank(df: DataFrame, value: str, rank_name: str) -> DataFrame:
    """Add ``rank_name`` = 1 + number of rows with a strictly greater ``value``.

    Equal values share a rank; a NULL value gets a NULL rank.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = prefix_sums(counts, [F.col(value).desc()], {"_greater": "_n"}, inclusive=False)
    ranks = ranked.select(value, (F.col("_greater") + 1).cast("bigint").alias(rank_name))
    return df.join(ranks, value, "left")


def top_k_with_ties(
    df: DataFrame,
    group: list[str],
    member: str,
    value: str,
    k: int,
    rank_name: str,
    salt_buckets: int = 16,
) -> DataFrame:
    """Rows whose ``value`` has fewer than ``k`` strictly greater values in their group.

    ``rank_name`` is 1 + the number of group members with a strictly
    greater value. A member among the top k of its group is also among the
    top k of its salted sub-group, so pruning each sub-group first changes
    no rank that is kept. Rows with NULL value are left out.
    """
    rows = df.where(F.col(value).isNotNull())
    salt = F.pmod(F.xxhash64(F.col(member)), F.lit(salt_buckets))
    local = Window.partitionBy(*group, "_salt").orderBy(F.col(value).desc())
    survivors = (
        rows.withColumn("_salt", salt)
        .withColumn("_local_rank", F.rank().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_salt", "_local_rank")
    )
    final = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return survivors.withColumn(rank_name, F.rank().over(final).cast("bigint")).where(F.col(rank_name) <= k)
