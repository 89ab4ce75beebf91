"""Market-basket mining over delivered orders.

Baskets are the distinct (order, item) pairs of delivered orders, where an
item is a product or a category label. Frequent item sets are found level
by level (Apriori): only items bought in at least ``min_orders`` orders
enter, and a set of size k+1 is only ever formed by extending a frequent
set of size k with a larger item of the same order. Each level is a join
of the surviving occurrences with the baskets and an exact count, so the
work follows the frequent sets actually present rather than all subsets of
every basket. Levels are checkpointed to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.sales import delivered_pairs, with_category
from orderlake.session import checkpoint_dir


def product_baskets(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (order_id, item) pairs of delivered orders, item = product id."""
    return (
        delivered_pairs(orders, items)
        .where(F.col("product_id").isNotNull())
        .select("order_id", F.col("product_id").alias("item"))
        .distinct()
    )


def label_baskets(orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Distinct (order_id, item) pairs of delivered orders, item = category label."""
    pairs = with_category(delivered_pairs(orders, items), products, translation)
    return pairs.select("order_id", F.col("category").alias("item")).distinct()


def _materialized(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def frequent_sets(baskets: DataFrame, min_orders: int, max_size: int | None = None) -> DataFrame:
    """Item sets contained in at least ``min_orders`` baskets.

    ``baskets`` holds distinct (order_id, item) rows and is read twice, so
    callers pass it materialized. Returns ``items`` (sorted array),
    ``set_size`` and ``order_count`` for every frequent set up to
    ``max_size`` items.
    """
    spark = baskets.sparkSession
    checkpoint_dir(spark)
    frequent_items = (
        baskets.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders).checkpoint()
    )
    pruned = baskets.join(frequent_items.select("item"), "item", "left_semi").checkpoint()
    occurrences = pruned.select("order_id", F.array("item").alias("items"), F.col("item").alias("last"))
    level = frequent_items.select(F.array("item").alias("items"), F.col("n").alias("order_count"))
    results = [level.withColumn("set_size", F.lit(1))]
    size = 1
    while size != max_size:
        extended = (
            occurrences.join(pruned.withColumnRenamed("item", "next"), "order_id")
            .where(F.col("next") > F.col("last"))
            .select("order_id", F.concat("items", F.array("next")).alias("items"), F.col("next").alias("last"))
        )
        counts = extended.groupBy("items").agg(F.count(F.lit(1)).alias("order_count")).where(
            F.col("order_count") >= min_orders
        )
        counts = counts.checkpoint()
        if counts.isEmpty():
            break
        size += 1
        results.append(counts.withColumn("set_size", F.lit(size)))
        if size == max_size:
            break
        occurrences = extended.join(counts.select("items"), "items", "left_semi").checkpoint()
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("items", F.col("set_size").cast("int"), F.col("order_count").cast("bigint"))


def product_pair_cooccurrence(orders: DataFrame, items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of distinct products bought together in at least ``min_orders`` delivered orders."""
    sets = frequent_sets(_materialized(product_baskets(orders, items)), min_orders, max_size=2).where(
        F.col("set_size") == 2
    )
    return sets.select(
        F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"), "order_count"
    )


def frequent_product_sets(orders: DataFrame, items: DataFrame, min_orders: int = 20) -> DataFrame:
    """Every product set contained in at least ``min_orders`` delivered orders."""
    return frequent_sets(_materialized(product_baskets(orders, items)), min_orders).select(
        F.col("items").alias("products"), "set_size", "order_count"
    )


def category_association_rules(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    min_orders: int = 10,
) -> DataFrame:
    """Rules A -> B between category labels bought in the same delivered order.

    Support, confidence and lift follow their usual definitions over the N
    delivered orders with at least one label; both directions of every
    label pair with at least ``min_orders`` joint orders are returned.
    """
    baskets = _materialized(label_baskets(orders, items, products, translation))
    n = baskets.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    sets = frequent_sets(baskets, min_orders, max_size=2)
    singles = sets.where(F.col("set_size") == 1).select(F.col("items")[0].alias("label"), F.col("order_count").alias("n_label"))
    pairs = sets.where(F.col("set_size") == 2).select(
        F.col("items")[0].alias("a"), F.col("items")[1].alias("b"), F.col("order_count").alias("n_ab")
    )
    both = pairs.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "n_ab").unionByName(
        pairs.select(F.col("b").alias("antecedent"), F.col("a").alias("consequent"), "n_ab")
    )
    ante = singles.select(F.col("label").alias("antecedent"), F.col("n_label").alias("n_a"))
    cons = singles.select(F.col("label").alias("consequent"), F.col("n_label").alias("n_b"))
    rules = both.join(ante, "antecedent").join(cons, "consequent")
    support = F.col("n_ab").cast("double") / n
    confidence = F.col("n_ab").cast("double") / F.col("n_a")
    return rules.select(
        "antecedent",
        "consequent",
        F.col("n_ab").cast("bigint").alias("n_ab"),
        support.alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_b").cast("double") / n)).alias("lift"),
    )
