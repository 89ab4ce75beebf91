"""Model jobs evaluated on their held-out outputs against naive baselines."""

from __future__ import annotations

import math

from orderlake.plans import queries


def _rmse_vs_mean(rows):
    actual = [r.actual_days for r in rows]
    mean = sum(actual) / len(actual)
    rmse_model = math.sqrt(sum((r.actual_days - r.predicted_days) ** 2 for r in rows) / len(rows))
    rmse_mean = math.sqrt(sum((a - mean) ** 2 for a in actual) / len(actual))
    return rmse_model, rmse_mean


def test_delivery_model_no_worse_than_mean(spark, sf001):
    scored = queries.delivery_days_model(spark, sf001)
    total, held = scored.count(), scored.where("held_out").count()
    assert 0.1 * total < held < 0.3 * total
    rows = scored.where("held_out").collect()
    assert len(rows) > 100
    rmse_model, rmse_mean = _rmse_vs_mean(rows)
    assert rmse_model <= 1.02 * rmse_mean


def test_delivery_model_learns_a_planted_relation(spark):
    # Made-up orders: crossing states adds ten days, heavy parcels two more.
    from pyspark.sql import functions as F

    from orderlake.operators.models import predict_delivery_days

    base = spark.range(4000).select(
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_id"),
        F.when(F.col("id") % 3 == 0, "AA").otherwise("BB").alias("seller_place"),
        F.when(F.col("id") % 2 == 0, "AA").otherwise("CC").alias("buyer_place"),
        (F.col("id") % 7).cast("double").alias("weight_g"),
    )
    feats = base.select(
        "*",
        (F.col("seller_place") == F.col("buyer_place")).cast("double").alias("same_state"),
        F.lit(1).alias("item_rows"),
        F.lit(10.0).alias("freight"),
        F.lit(50.0).alias("price"),
        F.lit(1000.0).alias("volume_cm3"),
        F.lit(3).alias("purchase_dow"),
        F.lit(20.0).alias("promised_days"),
    ).withColumn("delivery_days", 5 + 10 * (1 - F.col("same_state")) + 2 * F.col("weight_g") / 7)
    rmse_model, rmse_mean = _rmse_vs_mean(predict_delivery_days(feats).where("held_out").collect())
    assert rmse_model < 0.2 * rmse_mean


def _auc(scored):
    pos = [s for s, y in scored if y]
    neg = [s for s, y in scored if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_late_classifier_ranks_better_than_chance(spark, sf001):
    rows = queries.late_delivery_classifier(spark, sf001).where("held_out").collect()
    scored = [(r.late_probability, r.is_late) for r in rows]
    assert all(0.0 <= s <= 1.0 for s, _ in scored)
    assert _auc(scored) > 0.55
    late = [r for r in rows if r.is_late]
    caught, flagged = sum(r.predicted_late for r in late) / len(late), sum(r.predicted_late for r in rows) / len(rows)
    assert caught > flagged and caught > 0.3


def test_segments_cover_every_person(spark, sf001):
    seg = queries.customer_segments(spark, sf001)
    rfm = queries.customer_rfm(spark, sf001)
    assert seg.count() == rfm.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} == {0, 1, 2, 3}
