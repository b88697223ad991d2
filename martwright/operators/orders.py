"""Staging and business questions over the wide order-item table.

Revenue is the sum of item values (``price + freight``), because an order's
payment repeats on every one of its item rows.  Distinct order counts are
planned as two aggregation steps (first per group and order, then per
group), each with a map-side partial aggregation, so a state holding a large
share of all rows does not concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions import calendar_day, order_value, rounded_ratio, surrogate_key
from martwright.sources.schemas import ORDER_ITEM_COLUMNS

ORDER_VALUE_TYPE = "decimal(23,2)"
DELIVERED = "delivered"


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Item rows whose status is exactly ``delivered`` and that carry a payment, with ``total_order_value``."""
    return orders.where((F.col("order_status") == F.lit(DELIVERED)) & F.col("payment_value").isNotNull()).select(
        *ORDER_ITEM_COLUMNS, order_value("price", "freight_value").alias("total_order_value")
    )


def _revenue() -> F.Column:
    return F.sum("total_order_value").cast(ORDER_VALUE_TYPE).alias("revenue")


def revenue_by_category(delivered: DataFrame) -> DataFrame:
    """Revenue, item rows and distinct orders per product category (NULL is a group)."""
    return delivered.groupBy("product_category_name_english").agg(
        _revenue(), F.count(F.lit(1)).alias("item_rows"), F.count_distinct("order_id").alias("orders")
    )


def performance_by_location(delivered: DataFrame) -> DataFrame:
    """Distinct orders, revenue and mean review per customer state and city.

    The review mean is over distinct (order, score) pairs, so an order's score
    counts once however many items it has.  Three stacked aggregations give
    that without a distinct expansion: per (place, order, score), per
    (place, order), per place.
    """
    place = ["customer_state", "customer_city"]
    per_score = delivered.groupBy(*place, "order_id", "review_score").agg(F.sum("total_order_value").alias("_value"))
    per_order = per_score.groupBy(*place, "order_id").agg(
        F.sum("_value").alias("_value"),
        F.sum("review_score").alias("_score_sum"),
        F.count("review_score").alias("_score_n"),
    )
    return per_order.groupBy(*place).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_value").cast(ORDER_VALUE_TYPE).alias("revenue"),
        rounded_ratio(F.sum("_score_sum").cast("decimal(20,0)"), F.sum("_score_n")).alias("avg_review_score"),
    )


def revenue_trend_daily(delivered: DataFrame) -> DataFrame:
    """Distinct orders and revenue per purchase day."""
    return delivered.groupBy(calendar_day("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count_distinct("order_id").alias("orders"), _revenue()
    )


def revenue_trend_monthly(delivered: DataFrame) -> DataFrame:
    """Distinct orders and revenue per purchase year and month."""
    ts = F.col("order_purchase_timestamp")
    return delivered.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), _revenue()
    )


def revenue_trend(delivered: DataFrame, grain: str = "day") -> DataFrame:
    """Distinct orders and revenue per purchase ``day`` or ``month``."""
    if grain == "day":
        return revenue_trend_daily(delivered)
    if grain == "month":
        return revenue_trend_monthly(delivered)
    raise ValueError(f"grain must be 'day' or 'month', not {grain!r}")


def _late_measures():
    flag = F.col("is_late_delivery")
    late = F.count_if(flag).alias("late_rows")
    flagged = F.count(flag).alias("flagged_rows")
    return late, flagged


def late_delivery_rate(delivered: DataFrame) -> DataFrame:
    """Rows flagged late, rows with a flag, and their ratio (NULL with no flags)."""
    late, flagged = _late_measures()
    return delivered.agg(late, flagged).withColumn(
        "late_rate", F.try_divide(F.col("late_rows").cast("double"), F.col("flagged_rows"))
    )


def late_delivery_rate_by_state(delivered: DataFrame) -> DataFrame:
    """The late-delivery rate per customer state."""
    late, flagged = _late_measures()
    return (
        delivered.groupBy("customer_state")
        .agg(late, flagged)
        .withColumn("late_rate", F.try_divide(F.col("late_rows").cast("double"), F.col("flagged_rows")))
    )


def payment_type_mix(delivered: DataFrame) -> DataFrame:
    """Distinct orders, revenue and share of all delivered orders per payment type."""
    per_type = delivered.groupBy("payment_type").agg(F.count_distinct("order_id").alias("orders"), _revenue())
    total = delivered.agg(F.count_distinct("order_id").alias("_all_orders"))
    # A one-row total: broadcasting it is bounded by construction.
    return per_type.crossJoin(F.broadcast(total)).select(
        "payment_type",
        "orders",
        "revenue",
        F.try_divide(F.col("orders").cast("double"), F.col("_all_orders")).alias("order_share"),
    )


def review_by_late_flag(delivered: DataFrame) -> DataFrame:
    """Distinct orders and mean review over distinct (order, flag, score) per late flag."""
    triples = delivered.select("order_id", "is_late_delivery", "review_score").distinct()
    per_order = triples.groupBy("is_late_delivery", "order_id").agg(
        F.sum("review_score").alias("_score_sum"), F.count("review_score").alias("_score_n")
    )
    return per_order.groupBy("is_late_delivery").agg(
        F.count(F.lit(1)).alias("orders"),
        rounded_ratio(F.sum("_score_sum").cast("decimal(20,0)"), F.sum("_score_n")).alias("avg_review_score"),
    )


def category_monthly_revenue(delivered: DataFrame) -> DataFrame:
    """Revenue, distinct orders and item rows per category and purchase month."""
    ts = F.col("order_purchase_timestamp")
    return delivered.groupBy("product_category_name_english", F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        _revenue(), F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("item_rows")
    )


def top_categories_per_state(delivered: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest-revenue categories of each state (ties by category, NULL last).

    Revenue is aggregated first, so the ranking window only sees one row per
    (state, category) and its size is bounded by the number of categories.
    """
    revenue = (
        delivered.groupBy("customer_state", "product_category_name_english")
        .agg(_revenue())
        .where(F.col("revenue").isNotNull())
    )
    order = Window.partitionBy("customer_state").orderBy(
        F.col("revenue").desc(), F.col("product_category_name_english").asc_nulls_last()
    )
    return (
        revenue.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("customer_state", "rank", "product_category_name_english", "revenue")
    )


def customer_order_frequency(delivered: DataFrame) -> DataFrame:
    """How many customers placed n distinct delivered orders, per n."""
    per_customer = (
        delivered.select("customer_id", "order_id")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders_per_customer"))
    )
    return per_customer.groupBy("orders_per_customer").agg(F.count(F.lit(1)).alias("customers"))


def order_payment_mismatch(delivered: DataFrame) -> DataFrame:
    """Orders whose recorded payment differs from the sum of their item values.

    Exact repeats are dropped first.  Rows equal in (order, item) are copies,
    so an order keeps at most one row per item position and the set of its
    payment values stays small.
    """
    items = delivered.distinct()
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.when(
            F.count("total_order_value") == F.count(F.lit(1)), F.sum("total_order_value")
        ).cast(ORDER_VALUE_TYPE).alias("items_value"),
        F.collect_set("payment_value").alias("_payments"),
    )
    return (
        per_order.select("order_id", F.explode("_payments").alias("payment_value"), "items", "items_value")
        .where(F.col("items_value").isNull() | (F.col("payment_value") != F.col("items_value")))
        .withColumn("difference", (F.col("payment_value") - F.col("items_value")).cast("decimal(24,2)"))
    )


def delivered_spelling_variants(orders: DataFrame) -> DataFrame:
    """Status texts that mean ``delivered`` after trimming and lower-casing but miss the exact match."""
    status = F.col("order_status")
    return (
        orders.where((status != F.lit(DELIVERED)) & (F.lower(F.trim(status)) == F.lit(DELIVERED)))
        .groupBy(status.alias("raw_status"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count("payment_value").alias("rows_with_payment"))
    )


def order_level_fact(delivered: DataFrame) -> DataFrame:
    """One row per delivered order, so that a payment counts once in a sum.

    Exact repeats are dropped first.  The order's own attributes come from its
    row with the lowest item position, NULLs included.  An order without a
    purchase time there has no date key.  The set of products is bounded by
    the order's item positions.
    """
    attributes = ["customer_id", "customer_city", "customer_state", "payment_type", "payment_value", "review_score",
                  "is_late_delivery", "order_purchase_timestamp"]
    per_order = delivered.distinct().groupBy("order_id").agg(
        F.min(F.struct("order_item_id", *attributes)).alias("_first"),
        F.count(F.lit(1)).alias("items"),
        F.size(F.collect_set("product_id")).cast("long").alias("products"),
        F.sum("total_order_value").cast(ORDER_VALUE_TYPE).alias("items_value"),
    )
    rows = per_order.select("order_id", "_first.*", "items", "products", "items_value")
    rows = rows.withColumn("_day", calendar_day("order_purchase_timestamp"))
    return rows.withColumn("date_id", F.when(F.col("_day").isNotNull(), surrogate_key("_day"))).select(
        "order_id", "customer_id", "customer_city", "customer_state", "date_id", "payment_type", "payment_value",
        "items", "products", "items_value", "review_score", "is_late_delivery",
    )


def customer_retention(delivered: DataFrame) -> DataFrame:
    """Per month of first purchase, how many customers buy again in each later month.

    Rows are reduced to one per customer and month before the window, which
    therefore sees at most one row per calendar month of a customer.
    """
    active = (
        delivered.where(F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", F.trunc(calendar_day("order_purchase_timestamp"), "month").alias("_month"))
        .distinct()
        .withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_id")))
    )
    months = lambda day: F.year(day) * 12 + F.month(day)
    since = (months("_month") - months("cohort_month")).alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("customers"))
    # Everyone of a cohort is active in its first month, which therefore has the cohort's size.
    first = F.when(F.col("months_since") == 0, F.col("customers"))
    return counts.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_month"))).withColumn(
        "retention_rate", F.col("customers").cast("double") / F.col("cohort_size")
    )


def products_bought_together(delivered: DataFrame) -> DataFrame:
    """Pairs of products sold in the same order, and how much more often than chance they meet (``lift``).

    Pairs are formed inside each order's set of products, which its few item
    positions bound, and counted with a map-side partial step.
    """
    baskets = delivered.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    later = lambda a, i: F.transform(
        F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))
    )
    pairs = (
        baskets.select(F.inline(F.flatten(F.transform("products", later))))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    sold = baskets.select(F.explode("products").alias("_product")).groupBy("_product").agg(F.count(F.lit(1)).alias("_n"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("_product").alias(f"product_{side}"), F.col("_n").alias(f"orders_{side}")), f"product_{side}")
    total = baskets.agg(F.count(F.lit(1)).cast("double").alias("_all"))
    # A one-row total: broadcasting it is bounded by construction.
    lift = F.col("orders") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift")
    )
