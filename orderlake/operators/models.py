"""Predictive jobs on Spark ML: delivery time, lateness, customer segments, sales forecast.

Features come from the staged tables with DataFrame joins and aggregates;
models are Spark ML estimators, trained on all executors. Every order is
scored. One order in five, chosen by a hash of ``order_id`` (the same on
every run, no random state), is held out of training and flagged
``held_out``, so accuracy can be read off the job's own output.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.analytics import customer_rfm
from orderlake.operators.fulfilment import days_between
from orderlake.operators.sales import daily_sales, delivered_orders
from orderlake.session import checkpoint_dir

HELD_OUT_BUCKETS = 5  # one bucket in five is held out
SEED = 7


def held_out(key: str = "order_id"):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(HELD_OUT_BUCKETS)) == 0


def order_features(
    orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """One row per delivered order row with known purchase and delivery times.

    Carries the delivery outcome (days, lateness) and the order's seller
    and buyer places, product size and freight.
    """
    o = delivered_orders(orders).where(
        F.col("order_id").isNotNull()
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    )
    o = o.select(
        "order_id",
        "customer_id",
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        days_between("order_purchase_timestamp", "order_estimated_delivery_date").alias("promised_days"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("is_late"),
        F.dayofweek("order_purchase_timestamp").alias("purchase_dow"),
    ).where(F.col("promised_days").isNotNull())
    p = products.select(
        "product_id",
        F.col("product_weight_g").cast("double").alias("weight_g"),
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).cast("double").alias("volume_cm3"),
    )
    s = sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    per_order = (
        items.where(F.col("order_id").isNotNull())
        .join(p, "product_id", "left")
        .join(s, "seller_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.sum("freight_value").cast("double").alias("freight"),
            F.sum("price").cast("double").alias("price"),
            F.sum("weight_g").alias("weight_g"),
            F.max("volume_cm3").alias("volume_cm3"),
            F.min("seller_state").alias("seller_state"),
        )
    )
    c = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    feats = o.join(per_order, "order_id", "left").join(c, "customer_id", "left")
    return feats.select(
        "*",
        F.coalesce(F.col("seller_state"), F.lit("?")).alias("seller_place"),
        F.coalesce(F.col("customer_state"), F.lit("?")).alias("buyer_place"),
        (F.col("seller_state") == F.col("customer_state")).cast("double").alias("same_state"),
    ).fillna({"item_rows": 0, "freight": 0.0, "price": 0.0, "weight_g": 0.0, "volume_cm3": 0.0, "same_state": 0.0})


NUMERIC_FEATURES = ("item_rows", "freight", "price", "weight_g", "volume_cm3", "same_state", "purchase_dow")


def _feature_stages(extra_numeric: tuple[str, ...] = ()):
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in ("seller_place", "buyer_place")
    ]
    encoder = OneHotEncoder(inputCols=["seller_place_ix", "buyer_place_ix"], outputCols=["seller_oh", "buyer_oh"])
    assembler = VectorAssembler(
        inputCols=["seller_oh", "buyer_oh", *NUMERIC_FEATURES, *extra_numeric], outputCol="features", handleInvalid="keep"
    )
    return [*indexers, encoder, assembler]


def _materialized(df: DataFrame) -> DataFrame:
    """Write features once; estimators make several passes over their input."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def predict_delivery_days(feats: DataFrame) -> DataFrame:
    """Fit a ridge regression of delivery days on the training orders; score every order."""
    feats = _materialized(feats.withColumn("held_out", held_out()))
    model = Pipeline(
        stages=[*_feature_stages(("promised_days",)), LinearRegression(labelCol="delivery_days", regParam=0.1)]
    ).fit(feats.where(~F.col("held_out")))
    return model.transform(feats).select(
        "order_id",
        F.col("delivery_days").alias("actual_days"),
        F.col("prediction").alias("predicted_days"),
        "held_out",
    )


def delivery_days_model(
    orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Delivered orders with actual and predicted days to delivery."""
    return predict_delivery_days(order_features(orders, items, products, customers, sellers))


def late_delivery_classifier(
    orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Delivered orders with the predicted chance of arriving after the estimate.

    Late orders are few, so an order is predicted late when its chance is
    above the share of late orders in training, not above one half.
    """
    feats = _materialized(
        order_features(orders, items, products, customers, sellers)
        .withColumn("label", F.col("is_late").cast("double"))
        .withColumn("held_out", held_out())
    )
    training = feats.where(~F.col("held_out"))
    model = Pipeline(
        stages=[*_feature_stages(("promised_days",)), LogisticRegression(maxIter=50, regParam=0.01)]
    ).fit(training)
    late_share = training.agg(F.avg("label")).scalar()
    chance = vector_to_array("probability")[1]
    return model.transform(feats).select(
        "order_id",
        "is_late",
        chance.alias("late_probability"),
        (chance > late_share).alias("predicted_late"),
        "held_out",
    )


def signed_log(c):
    """log(1 + |x|) with the sign of x, defined for negative amounts too."""
    x = c.cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


def customer_segments(orders: DataFrame, items: DataFrame, customers: DataFrame, k: int = 4) -> DataFrame:
    """k-means segments of people over log-scaled recency, frequency and monetary value."""
    rfm = _materialized(customer_rfm(orders, items, customers))
    logged = rfm.select(
        "*",
        signed_log(F.col("recency_days")).alias("r"),
        signed_log(F.col("frequency")).alias("f"),
        signed_log(F.col("monetary")).alias("m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(logged)
    return model.transform(logged).select(
        "customer_unique_id", "segment", "recency_days", "frequency", "monetary"
    )


def daily_series(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered sales per day over the whole purchase range, days without sales as 0."""
    daily = daily_sales(orders, items).select("order_date", F.coalesce("total_sales", F.lit(0)).cast("double").alias("sales"))
    bounds = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    return days.join(daily, "order_date", "left").fillna({"sales": 0.0})


def _calendar(df: DataFrame, origin) -> DataFrame:
    return df.select(
        "*",
        F.datediff("order_date", origin).cast("double").alias("t"),
        F.dayofweek("order_date").cast("string").alias("dow"),
    )


def daily_sales_forecast(orders: DataFrame, items: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast of delivered sales for the ``horizon_days`` after the last purchase day.

    A linear model of trend and weekday is fitted on the whole daily
    series; its forecasts are floored at zero.
    """
    series = _materialized(daily_series(orders, items))
    origin = series.agg(F.min("order_date")).scalar()
    train = _calendar(series, origin)
    future = _calendar(
        series.agg(F.max("order_date").alias("last")).select(
            F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days))).alias("order_date")
        ),
        origin,
    )
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="dow", outputCol="dow_ix"),
            OneHotEncoder(inputCols=["dow_ix"], outputCols=["dow_oh"]),
            VectorAssembler(inputCols=["t", "dow_oh"], outputCol="features"),
            LinearRegression(labelCol="sales", regParam=0.0),
        ]
    )
    model = pipeline.fit(train)
    return model.transform(future).select(
        "order_date", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_sales")
    )
