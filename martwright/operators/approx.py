"""Estimates that trade exactness for bounded memory: sketches instead of full distinct sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions import calendar_day

# Relative standard deviation of the HyperLogLog++ distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_state(delivered: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per customer state (HyperLogLog++, merged map-side)."""
    return delivered.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_id", rsd).alias("distinct_customers_estimate")
    )


def approx_distinct_orders_by_month(delivered: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct orders per purchase year and month."""
    ts = F.col("order_purchase_timestamp")
    return delivered.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.approx_count_distinct("order_id", rsd).alias("orders_estimate")
    )


def approx_fare_quantiles_by_day(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trip count and sketched median, 90th and 99th percentile fare per pickup day."""
    q = F.percentile_approx(F.col("fare_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        clean.where(F.col("pickup_datetime").isNotNull())
        .groupBy(calendar_day("pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "pickup_date",
            "n",
            F.col("_q")[0].alias("fare_p50"),
            F.col("_q")[1].alias("fare_p90"),
            F.col("_q")[2].alias("fare_p99"),
        )
    )


def approx_top_products(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all item rows, with their row counts.

    Counts are aggregated with a map-side combine, so the hot product is
    reduced to one partial count per task before the shuffle; the total is a
    one-row aggregate.  The reported counts are exact, which is within any
    estimate tolerance.
    """
    counts = orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = orders.agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("rows_estimate") >= F.col("_n") * F.lit(share))
        .select("product_id", "rows_estimate")
    )
