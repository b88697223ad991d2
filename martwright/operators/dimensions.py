"""Dimensions of the trip and order star schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions import calendar_day, day_of_week, is_weekend, surrogate_key


def date_dim(df: DataFrame, column: str, with_weekday: bool = True) -> DataFrame:
    """One row per observed calendar day of ``column`` (no gap filling), keyed by a hashed id.

    A NULL timestamp gives one NULL-day row whose key hashes the NULL
    placeholder.  The distinct is planned as a partial aggregation, so each
    task reduces its rows to the few days it saw before the shuffle.
    """
    days = df.select(calendar_day(column).alias("full_date")).distinct()
    parts = [surrogate_key("full_date").alias("date_id"), "full_date"]
    if with_weekday:
        parts.append(day_of_week("full_date").alias("day_of_week"))
    parts += [
        F.month("full_date").alias("month"),
        F.year("full_date").alias("year"),
        is_weekend("full_date").alias("is_weekend"),
    ]
    return days.select(*parts)


def trip_date_dim(clean: DataFrame) -> DataFrame:
    """Date dimension of the pickup days of clean trips."""
    return date_dim(clean, "pickup_datetime", with_weekday=True)


def order_date_dim(delivered: DataFrame) -> DataFrame:
    """Date dimension of the purchase days of delivered orders (no weekday column)."""
    return date_dim(delivered, "order_purchase_timestamp", with_weekday=False)


def location_dim(zones: DataFrame) -> DataFrame:
    """The zone lookup as a location dimension."""
    return zones.select(F.col("zone_id").alias("location_id"), "zone_name", "borough")


def customer_dim(delivered: DataFrame) -> DataFrame:
    """Distinct (customer, city, state) of delivered orders; a customer may have several rows."""
    return delivered.select("customer_id", "customer_city", "customer_state").distinct()


def product_dim(delivered: DataFrame) -> DataFrame:
    """Distinct (product, category) of delivered orders; a NULL category is kept."""
    return delivered.select("product_id", "product_category_name_english").distinct()
