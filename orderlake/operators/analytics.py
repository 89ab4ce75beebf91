"""Sales rankings, running figures, shares and customer behaviour.

All of these build on the delivered pairs of ``operators.sales``. Global
totals enter as scalar subqueries (one value, broadcast by Spark), ordered
figures use the distributed helpers of ``functions.ranking``, and per-person
figures are computed by grouping on ``customer_unique_id`` reached through
the staged customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import SUM_TYPE, exact_sum, ratio
from orderlake.functions.ranking import descending_rank, prefix_sums, top_k_with_ties
from orderlake.operators.sales import (
    daily_sales,
    delivered_orders,
    delivered_pairs,
    with_category,
)
from orderlake.operators.staging import over_staged
from orderlake.session import checkpoint_dir


def _month(ts: str = "order_purchase_timestamp"):
    return F.trunc(F.to_date(ts), "month")


def seller_sales_rank(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sellers by delivered sales: rank (ties share) and share of the grand total."""
    checkpoint_dir(orders.sparkSession)
    # One row per seller, written once: the grand total and the ranks both read it.
    totals = (
        delivered_pairs(orders, items).groupBy("seller_id").agg(exact_sum("price").alias("total_sales")).checkpoint()
    )
    grand = totals.agg(F.sum("total_sales")).scalar()
    ranked = descending_rank(totals, "total_sales", "sales_rank")
    return ranked.select(
        "seller_id", "total_sales", "sales_rank", ratio(F.col("total_sales"), grand).alias("sales_share")
    )


def top_sellers_per_category(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame, k: int = 3
) -> DataFrame:
    """Top ``k`` sellers by delivered sales within each category label, ties kept."""
    pairs = with_category(delivered_pairs(orders, items), products, translation)
    totals = pairs.groupBy(F.col("category").alias("product_category_name"), "seller_id").agg(
        exact_sum("price").alias("total_sales")
    )
    top = top_k_with_ties(totals, ["product_category_name"], "seller_id", "total_sales", k, "seller_rank")
    return top.select("product_category_name", "seller_id", "total_sales", "seller_rank")


def daily_sales_running_total(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Cumulative delivered sales and orders by purchase day (NULL totals count as 0)."""
    daily = daily_sales(orders, items).select(
        "order_date",
        "total_sales",
        "order_count",
        F.coalesce("total_sales", F.lit(0).cast(SUM_TYPE)).alias("_sales"),
    )
    running = prefix_sums(
        daily, [F.col("order_date")], {"cumulative_sales": "_sales", "cumulative_orders": "order_count"}
    )
    return running.select(
        "order_date",
        "total_sales",
        F.col("cumulative_sales").cast(SUM_TYPE).alias("cumulative_sales"),
        F.col("cumulative_orders").cast("bigint").alias("cumulative_orders"),
    )


def daily_sales_moving_avg_7d(orders: DataFrame, items: DataFrame, days: int = 7) -> DataFrame:
    """Average of delivered sales over the ``days`` calendar days ending on each sales day.

    Each day's total is spread to the days whose window contains it and
    summed there, an aggregation that needs no global ordering; missing days
    and NULL totals count as zero.
    """
    daily = daily_sales(orders, items).select("order_date", "total_sales")
    spread = daily.select(
        F.explode(F.sequence(F.col("order_date"), F.date_add("order_date", days - 1))).alias("order_date"),
        F.coalesce("total_sales", F.lit(0).cast(SUM_TYPE)).alias("_s"),
    )
    sums = spread.groupBy("order_date").agg(F.sum("_s").alias("_window"))
    return (
        daily.join(sums, "order_date", "left")
        .select(
            "order_date",
            "total_sales",
            F.round(F.col("_window") / F.lit(days), 2).cast(SUM_TYPE).alias("moving_avg_7d"),
        )
    )


def category_monthly_share(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Each category label's share of delivered sales per purchase month."""
    pairs = with_category(
        delivered_pairs(orders, items, ("order_purchase_timestamp",), require_purchase_time=True),
        products,
        translation,
    )
    per = pairs.groupBy(_month().alias("order_month"), F.col("category").alias("product_category_name")).agg(
        exact_sum("price").alias("total_sales")
    )
    months = per.groupBy("order_month").agg(F.sum("total_sales").alias("_month_total"))
    return per.join(months, "order_month").select(
        "order_month",
        "product_category_name",
        "total_sales",
        ratio(F.col("total_sales"), F.col("_month_total")).alias("month_share"),
    )


def seller_concentration(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Seller count, top seller's share and Herfindahl index of positive seller sales."""
    s = (
        delivered_pairs(orders, items)
        .groupBy("seller_id")
        .agg(F.sum("price").alias("s"))
        .where(F.col("s") > 0)
        .select(F.col("s").cast("double").alias("s"))
    )
    agg = s.agg(
        F.count(F.lit(1)).alias("seller_count"),
        F.sum("s").alias("_t"),
        F.max("s").alias("_top"),
        F.sum(F.col("s") * F.col("s")).alias("_sq"),
    )
    return agg.select(
        "seller_count",
        ratio(F.col("_top"), F.col("_t")).alias("top_seller_share"),
        F.when(F.col("_t") != 0, F.col("_sq") / (F.col("_t") * F.col("_t"))).alias("hhi"),
    )


def persons(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_unique_id) links with a known person."""
    return (
        customers.where(F.col("customer_unique_id").isNotNull())
        .select("customer_id", "customer_unique_id")
        .distinct()
    )


def delivered_person_orders(orders: DataFrame, customers: DataFrame, require_purchase_time: bool) -> DataFrame:
    """Delivered order rows joined to the persons of their customer ids (unmatched dropped)."""
    o = delivered_orders(orders).select("order_id", "customer_id", "order_purchase_timestamp")
    if require_purchase_time:
        o = o.where(F.col("order_purchase_timestamp").isNotNull())
    return o.join(persons(customers), "customer_id")


def repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People with two or more distinct delivered orders, with first and last purchase."""
    po = delivered_person_orders(orders, customers, require_purchase_time=False)
    return (
        po.groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
        .where(F.col("order_count") >= 2)
    )


def customer_rfm(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value (item prices) per person.

    An order without an id counts for recency only.
    """
    reference_day = (
        delivered_orders(orders).agg(F.max(F.to_date("order_purchase_timestamp"))).scalar()
    )
    po = (
        delivered_person_orders(orders, customers, require_purchase_time=True)
        .groupBy("customer_unique_id", "order_id")
        .agg(F.max(F.to_date("order_purchase_timestamp")).alias("_day"))
    )
    order_value = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum("price").alias("_value"))
    return (
        po.join(order_value, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max("_day").alias("_last"),
            F.count("order_id").alias("frequency"),
            F.coalesce(F.sum("_value"), F.lit(0)).cast(SUM_TYPE).alias("monetary"),
        )
        .select(
            "customer_unique_id",
            F.datediff(reference_day, F.col("_last")).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People active per month since the month of their first delivered purchase."""
    pm = (
        delivered_person_orders(orders, customers, require_purchase_time=True)
        .select("customer_unique_id", _month().alias("_month"))
        .distinct()
    )
    first = pm.groupBy("customer_unique_id").agg(F.min("_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        pm.join(first, "customer_unique_id")
        .select(
            "cohort_month",
            F.months_between("_month", "cohort_month").cast("int").alias("months_since"),
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "active", "cohort_size")


def _first_and_active(pairs: DataFrame, who: str, active_name: str, new_name: str) -> DataFrame:
    pm = pairs.select(who, _month().alias("order_month")).distinct()
    first = pm.groupBy(who).agg(F.min("order_month").alias("_first"))
    return (
        pm.join(first, who)
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias(active_name),
            F.count_if(F.col("order_month") == F.col("_first")).alias(new_name),
        )
    )


def active_sellers_monthly(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sellers with delivered sales per purchase month, and how many sell for the first time."""
    pairs = delivered_pairs(
        orders, items, ("order_purchase_timestamp",), require_purchase_time=True
    ).where(F.col("seller_id").isNotNull())
    return _first_and_active(pairs, "seller_id", "active_sellers", "new_sellers")


def new_customers_monthly(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People buying per purchase month, and how many buy for the first time."""
    po = delivered_person_orders(orders, customers, require_purchase_time=True)
    return _first_and_active(po, "customer_unique_id", "active_customers", "new_customers")


# DuckDB statements of the same results, over the raw tables and the staging CTEs.
_PERSON_ORDERS_CTE = """
persons AS (SELECT DISTINCT customer_id, customer_unique_id FROM stg_customers WHERE customer_unique_id IS NOT NULL),
person_orders AS (
  SELECT o.order_id, o.order_purchase_timestamp, p.customer_unique_id
  FROM stg_orders o JOIN persons p ON o.customer_id = p.customer_id
  WHERE o.order_status = 'delivered')
"""

SELLER_SALES_RANK_SQL = over_staged(
    f""",
totals AS (SELECT seller_id, CAST(sum(price) AS DECIMAL(20, 2)) AS total_sales FROM pairs GROUP BY seller_id),
grand AS (SELECT sum(total_sales) AS g FROM totals)
SELECT t.seller_id, t.total_sales,
  CASE WHEN t.total_sales IS NOT NULL THEN
    CAST(1 + (SELECT count(*) FROM totals u WHERE u.total_sales > t.total_sales) AS BIGINT) END AS sales_rank,
  CASE WHEN g <> 0 THEN CAST(t.total_sales AS DOUBLE) / CAST(g AS DOUBLE) END AS sales_share
FROM totals t, grand"""
)

TOP_SELLERS_PER_CATEGORY_SQL = over_staged(
    f""",
totals AS (
  SELECT category AS product_category_name, seller_id, CAST(sum(price) AS DECIMAL(20, 2)) AS total_sales
  FROM labelled GROUP BY 1, 2),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY product_category_name ORDER BY total_sales DESC) AS seller_rank
  FROM totals WHERE total_sales IS NOT NULL)
SELECT product_category_name, seller_id, total_sales, CAST(seller_rank AS BIGINT) AS seller_rank
FROM ranked WHERE seller_rank <= 3"""
)

DAILY_SALES_RUNNING_TOTAL_SQL = over_staged(
    f"""
SELECT order_date, total_sales,
  CAST(sum(coalesce(total_sales, 0)) OVER (ORDER BY order_date) AS DECIMAL(20, 2)) AS cumulative_sales,
  CAST(sum(order_count) OVER (ORDER BY order_date) AS BIGINT) AS cumulative_orders
FROM daily ORDER BY order_date"""
)

# The moving average divides whole cents by 7 and rounds half away from
# zero with integer arithmetic, so the check does not depend on floats.
DAILY_SALES_MOVING_AVG_7D_SQL = over_staged(
    f""",
windowed AS (
  SELECT d.order_date, d.total_sales,
    CAST((SELECT sum(coalesce(e.total_sales, 0)) FROM daily e
          WHERE e.order_date BETWEEN d.order_date - INTERVAL 6 DAY AND d.order_date) * 100 AS HUGEINT) AS cents
  FROM daily d)
SELECT order_date, total_sales,
  CAST(CAST(sign(cents) * ((2 * abs(cents) + 7) // 14) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2)) AS moving_avg_7d
FROM windowed ORDER BY order_date"""
)

CATEGORY_MONTHLY_SHARE_SQL = over_staged(
    f""",
per AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month,
    category AS product_category_name, CAST(sum(price) AS DECIMAL(20, 2)) AS total_sales
  FROM labelled WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT order_month, product_category_name, total_sales,
  CASE WHEN sum(total_sales) OVER (PARTITION BY order_month) <> 0 THEN
    CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER (PARTITION BY order_month) AS DOUBLE) END AS month_share
FROM per"""
)

SELLER_CONCENTRATION_SQL = over_staged(
    f""",
s AS (SELECT CAST(sum(price) AS DOUBLE) AS s FROM pairs GROUP BY seller_id HAVING sum(price) > 0)
SELECT CAST(count(*) AS BIGINT) AS seller_count,
  CASE WHEN sum(s) <> 0 THEN max(s) / sum(s) END AS top_seller_share,
  CASE WHEN sum(s) <> 0 THEN sum(s * s) / (sum(s) * sum(s)) END AS hhi
FROM s"""
)

REPEAT_CUSTOMERS_SQL = over_staged(
    f""", {_PERSON_ORDERS_CTE}
SELECT customer_unique_id, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
  min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM person_orders GROUP BY 1 HAVING count(DISTINCT order_id) >= 2"""
)

CUSTOMER_RFM_SQL = over_staged(
    f""", {_PERSON_ORDERS_CTE},
ref AS (SELECT max(CAST(order_purchase_timestamp AS DATE)) AS d FROM stg_orders WHERE order_status = 'delivered'),
po AS (
  SELECT customer_unique_id, order_id, max(CAST(order_purchase_timestamp AS DATE)) AS day
  FROM person_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
val AS (SELECT order_id, sum(price) AS v FROM stg_order_items WHERE order_id IS NOT NULL GROUP BY 1)
SELECT customer_unique_id, CAST(datediff('day', max(day), (SELECT d FROM ref)) AS INTEGER) AS recency_days,
  CAST(count(order_id) AS BIGINT) AS frequency, CAST(coalesce(sum(v), 0) AS DECIMAL(20, 2)) AS monetary
FROM po LEFT JOIN val USING (order_id) GROUP BY 1"""
)

COHORT_RETENTION_SQL = over_staged(
    f""", {_PERSON_ORDERS_CTE},
pm AS (
  SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m
  FROM person_orders WHERE order_purchase_timestamp IS NOT NULL),
first AS (SELECT customer_unique_id, min(m) AS cohort_month FROM pm GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT f.cohort_month,
  CAST((year(pm.m) - year(f.cohort_month)) * 12 + month(pm.m) - month(f.cohort_month) AS INTEGER) AS months_since,
  CAST(count(*) AS BIGINT) AS active, CAST(any_value(s.cohort_size) AS BIGINT) AS cohort_size
FROM pm JOIN first f USING (customer_unique_id) JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2"""
)

ACTIVE_SELLERS_MONTHLY_SQL = over_staged(
    f""",
sm AS (
  SELECT DISTINCT seller_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month
  FROM pairs WHERE order_purchase_timestamp IS NOT NULL AND seller_id IS NOT NULL),
first AS (SELECT seller_id, min(order_month) AS f FROM sm GROUP BY 1)
SELECT order_month, CAST(count(*) AS BIGINT) AS active_sellers,
  CAST(count(*) FILTER (WHERE order_month = f) AS BIGINT) AS new_sellers
FROM sm JOIN first USING (seller_id) GROUP BY 1 ORDER BY 1"""
)

NEW_CUSTOMERS_MONTHLY_SQL = over_staged(
    f""", {_PERSON_ORDERS_CTE},
pm AS (
  SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month
  FROM person_orders WHERE order_purchase_timestamp IS NOT NULL),
first AS (SELECT customer_unique_id, min(order_month) AS f FROM pm GROUP BY 1)
SELECT order_month, CAST(count(*) AS BIGINT) AS active_customers,
  CAST(count(*) FILTER (WHERE order_month = f) AS BIGINT) AS new_customers
FROM pm JOIN first USING (customer_unique_id) GROUP BY 1 ORDER BY 1"""
)
