"""Revenue marts and profiles over clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions import calendar_day, clock_hour, day_of_week, duration_minutes, exact_mean, is_weekend, rounded_ratio
from martwright.functions.money import PERCENT_TYPE


def trip_measure_parts(clean: DataFrame, *keys) -> DataFrame:
    """Additive parts of the daily-mart measures per group: counts and exact decimal sums.

    The parts of two groups combine by addition, so batch marts and streaming
    state share them and means are divided and rounded only once, at the end.
    """
    percent = F.col("tip_percentage").cast(PERCENT_TYPE)
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("trip_distance").alias("_distance_sum"),
        F.count("trip_distance").alias("_distance_n"),
        F.sum(percent).alias("_percent_sum"),
        F.count(percent).alias("_percent_n"),
    )


def finish_trip_measures(parts: DataFrame, keys: list[str]) -> DataFrame:
    """The daily-mart measures from their additive parts: exact means rounded half away from zero."""
    return parts.select(
        *keys,
        F.col("total_trips").cast("long").alias("total_trips"),
        F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        rounded_ratio(F.col("_distance_sum"), F.col("_distance_n")).alias("avg_trip_distance"),
        rounded_ratio(F.col("_percent_sum"), F.col("_percent_n")).alias("avg_tip_percentage"),
    )


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Per pickup day: trips, revenue, mean distance and mean tip percentage, newest day first."""
    parts = trip_measure_parts(clean, calendar_day("pickup_datetime").alias("pickup_date"))
    return finish_trip_measures(parts, ["pickup_date"]).orderBy(F.col("pickup_date").desc_nulls_first())


def monthly_trip_revenue(clean: DataFrame) -> DataFrame:
    """The daily mart's measures grouped by pickup year and month."""
    ts = F.col("pickup_datetime")
    parts = trip_measure_parts(clean, F.year(ts).alias("year"), F.month(ts).alias("month"))
    return finish_trip_measures(parts, ["year", "month"])


def long_trip_revenue(long: DataFrame) -> DataFrame:
    """Per pickup day of long trips: count, fare revenue and the unrounded mean distance."""
    return (
        long.groupBy(calendar_day("pickup_datetime").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("total_long_trips"),
            F.sum("fare_amount").alias("long_trip_revenue"),
            F.try_divide(F.sum("trip_distance").cast("double"), F.count("trip_distance")).alias("avg_distance"),
        )
        .orderBy(F.col("pickup_date").desc_nulls_first())
    )


def long_trip_share_by_day(clean: DataFrame, min_miles: float = 10) -> DataFrame:
    """Per pickup day: clean trips, long trips among them and the long share."""
    long_flag = F.col("trip_distance") > F.lit(min_miles)
    return (
        clean.groupBy(calendar_day("pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("total_trips"), F.count_if(long_flag).alias("long_trips"))
        .withColumn("long_share", F.col("long_trips").cast("double") / F.col("total_trips"))
    )


def weekend_vs_weekday_revenue(clean: DataFrame) -> DataFrame:
    """Trips, revenue, active days and revenue per day on weekends versus weekdays."""
    day = calendar_day("pickup_datetime")
    return (
        clean.groupBy(is_weekend(day).alias("is_weekend"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.count_distinct(day).alias("days"),
        )
        .withColumn("revenue_per_day", F.try_divide(F.col("revenue"), F.col("days")).cast("double"))
    )


def weekday_trip_profile(clean: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per weekday (Sunday 0) of pickup."""
    return clean.groupBy(day_of_week(calendar_day("pickup_datetime")).alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg(F.col("trip_duration_min").cast("double")).alias("avg_duration_min"),
    )


def tip_by_passenger_count(clean: DataFrame) -> DataFrame:
    """Trips, tipped trips and exact mean tip percentage per passenger count."""
    return clean.groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        exact_mean("tip_percentage", as_decimal=PERCENT_TYPE).alias("avg_tip_percentage"),
    )


def load_lag_profile(trips: DataFrame) -> DataFrame:
    """Per load day: rows loaded, the pickup days they reach back to and the largest lag in days."""
    load_day = calendar_day("loaded_at")
    pickup_day = calendar_day("pickup_datetime")
    return trips.groupBy(load_day.alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(pickup_day).alias("earliest_pickup_date"),
        F.max(pickup_day).alias("latest_pickup_date"),
        F.max(F.datediff(load_day, pickup_day)).cast("int").alias("max_lag_days"),
    )


def stored_duration_mismatch(trips: DataFrame) -> DataFrame:
    """Stored trips whose duration column disagrees with pickup and drop-off times."""
    computed = duration_minutes("pickup_datetime", "dropoff_datetime")
    return (
        trips.select("trip_id", "trip_duration_min", computed.alias("computed_min"))
        .where(~F.col("trip_duration_min").cast("long").eqNullSafe(F.col("computed_min")))
    )


def revenue_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per pickup day in either daily mart: trips and revenue before and after, and the change."""
    b = before.select(F.col("pickup_date").alias("_d"), F.col("total_trips").alias("trips_before"), F.col("total_revenue").alias("revenue_before"))
    a = after.select(F.col("pickup_date").alias("_e"), F.col("total_trips").alias("trips_after"), F.col("total_revenue").alias("revenue_after"))
    both = b.join(a, b["_d"].eqNullSafe(a["_e"]), "full_outer")
    zero = F.lit(0).cast("decimal(20,2)")
    return both.select(
        F.coalesce("_d", "_e").alias("pickup_date"),
        F.coalesce("trips_before", F.lit(0)).cast("long").alias("trips_before"),
        F.coalesce("trips_after", F.lit(0)).cast("long").alias("trips_after"),
        "revenue_before",
        "revenue_after",
        (F.coalesce("revenue_after", zero) - F.coalesce("revenue_before", zero)).cast("decimal(21,2)").alias("revenue_change"),
    )


def hourly_trip_profile(clean: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per pickup hour (0-23; NULL pickup is its own row)."""
    return clean.groupBy(F.hour("pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg(F.col("trip_duration_min").cast("double")).alias("avg_duration_min"),
    )


def refund_trips_by_day(trips: DataFrame) -> DataFrame:
    """Per pickup day of the stored trips: zero-fare and negative-fare trips and the refunded total."""
    return (
        trips.where(F.col("fare_amount") <= 0)
        .groupBy(calendar_day("pickup_datetime").alias("pickup_date"))
        .agg(
            F.count_if(F.col("fare_amount") == 0).alias("zero_fare_trips"),
            F.count_if(F.col("fare_amount") < 0).alias("negative_fare_trips"),
            F.sum(F.when(F.col("fare_amount") < 0, F.col("fare_amount"))).alias("refunded_fare"),
        )
    )


def trips_in_progress(clean: DataFrame) -> DataFrame:
    """Per clock hour in which a trip starts: its pickups, the most trips under way at one of them, and when that was first.

    A trip is under way from its pickup until just before its drop-off. Starts and
    ends are first summed up per moment and hour. The running total over all hours
    has one row per hour of the calendar; only moments of one hour are then put in order.
    """
    rides = clean.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    events = F.array(
        F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )
    moments = rides.select(F.inline(events)).groupBy("moment").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    moments = moments.withColumn("hour_start", clock_hour("moment"))
    change = F.sum(F.col("starts") - F.col("ends"))
    hours = moments.groupBy("hour_start").agg(change.alias("change"))
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour_start", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    in_hour = Window.partitionBy("hour_start").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("since", change.over(in_hour)).join(F.broadcast(hours), "hour_start").where("starts > 0")
    highest = F.min(F.struct((-F.col("before") - F.col("since")).alias("trips"), "moment")).alias("peak")
    return running.groupBy("hour_start").agg(F.sum("starts").alias("pickups"), highest).select(
        "hour_start", "pickups", (-F.col("peak.trips")).alias("peak_trips"), F.col("peak.moment").alias("peak_at")
    )
