"""Staging of stored taxi trips: validity filters and derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions import duration_hours, tip_percentage
from martwright.sources.schemas import TRIP_COLUMNS

# Clean trip columns: the ten stored columns with the tip percentage before loaded_at.
CLEAN_COLUMNS = TRIP_COLUMNS[:-1] + ["tip_percentage", "loaded_at"]


def is_valid_trip(min_distance: float = 0, min_fare: float = 0) -> Column:
    """Whether a trip has at least one passenger and its distance and fare are above the floors.

    The literals compare against the stored decimal columns directly, so as a
    filter the predicates are pushed into the Parquet scan.
    """
    return (
        (F.col("passenger_count") > 0)
        & (F.col("trip_distance") > F.lit(min_distance))
        & (F.col("fare_amount") > F.lit(min_fare))
    )


def valid_trips(trips: DataFrame, min_distance: float = 0, min_fare: float = 0) -> DataFrame:
    """The trips that ``is_valid_trip`` accepts; a NULL in any tested column drops the row."""
    return trips.where(is_valid_trip(min_distance, min_fare))


def _with_tip_percentage(trips: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    return trips.select(
        *TRIP_COLUMNS[:-1],
        tip_percentage("tip_amount", "fare_amount").alias("tip_percentage"),
        "loaded_at",
        *keep,
    )


def clean_trips(trips: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Valid trips (default floors) with ``tip_percentage``; ``keep`` names extra columns to carry."""
    return _with_tip_percentage(valid_trips(trips), keep)


def strict_trips(trips: DataFrame) -> DataFrame:
    """Trips longer than 1 mile with a fare above 5, with ``tip_percentage``."""
    return _with_tip_percentage(valid_trips(trips, min_distance=1, min_fare=5))


def trips_with_hours(trips: DataFrame, fractional: bool = False) -> DataFrame:
    """Every stored trip, unfiltered, with whole-hour duration and tip percentage."""
    return trips.select(
        *TRIP_COLUMNS[:-1],
        duration_hours("trip_duration_min", fractional).alias("trip_duration_hour"),
        tip_percentage("tip_amount", "fare_amount").alias("tip_percentage"),
        "loaded_at",
    )


def long_trips(clean: DataFrame, min_miles: float = 10) -> DataFrame:
    """Clean trips longer than ``min_miles``."""
    return clean.where(F.col("trip_distance") > F.lit(min_miles))
