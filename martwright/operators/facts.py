"""Fact tables of the trip and order star schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions import calendar_day
from martwright.sources.workspace import fresh_location

TRIP_FACT_COLUMNS = [
    "trip_id",
    "date_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_duration_min",
    "tip_percentage",
]

ORDER_FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "date_id",
    "payment_type",
    "payment_value",
    "price",
    "freight_value",
    "total_order_value",
    "review_score",
    "is_late_delivery",
]


def trip_fact(clean: DataFrame, dates: DataFrame) -> DataFrame:
    """Clean trips with the date key of their pickup day; a NULL pickup gets a NULL key.

    The date dimension holds one row per calendar day, so its size is bounded
    by the time span rather than the data volume, and it is broadcast.
    """
    d = F.broadcast(dates.select(F.col("date_id"), F.col("full_date").alias("_day")))
    joined = clean.withColumn("_pickup_day", calendar_day("pickup_datetime")).join(
        d, F.col("_pickup_day") == F.col("_day"), "left"
    )
    return joined.select(*TRIP_FACT_COLUMNS)


def _repeated_keys(dimension: DataFrame, key: str) -> DataFrame:
    """Keys with several rows in the dimension, and their number as ``_<key>_rows``.

    The table is stored first.  Its size is then known when the fact is planned,
    so Spark broadcasts it only if it is small.
    """
    spark, folder, rows = dimension.sparkSession, fresh_location(dimension.sparkSession, f"repeated-{key}"), f"_{key}_rows"
    repeated = dimension.groupBy(key).agg(F.count(F.lit(1)).alias(rows)).where(F.col(rows) > 1)
    repeated.write.parquet(folder)
    return spark.read.schema(repeated.schema).parquet(folder)


def order_fact(delivered: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Delivered item rows with their date key, repeated as their customer and product keys are ambiguous.

    A customer listed in two cities, or a product under two categories,
    multiplies the item's rows; that fan-out is kept on purpose so that the
    uniqueness check on ``order_id`` exposes it.  The fact takes no column from
    those two dimensions, so each item row is only repeated as often as its keys
    have rows there, and just the ambiguous keys are joined.  The date dimension
    is bounded by the calendar and is broadcast.
    """
    rows = delivered
    for dimension, key in ((customers, "customer_id"), (products, "product_id")):
        rows = rows.join(_repeated_keys(dimension, key), key, "left")
    d = F.broadcast(dates.select("date_id", F.col("full_date").alias("_day")))
    rows = rows.withColumn("_purchase_day", calendar_day("order_purchase_timestamp"))
    rows = rows.join(d, F.col("_purchase_day") == F.col("_day"), "left")
    times = F.coalesce("_customer_id_rows", F.lit(1)) * F.coalesce("_product_id_rows", F.lit(1))
    return rows.select(F.explode(F.sequence(F.lit(1).cast("long"), times)).alias("_row"), *ORDER_FACT_COLUMNS).drop("_row")
