"""Hand-computed expectations for trip staging, marts, dimensions and the fact."""

from datetime import date
from decimal import Decimal as D

from martwright.functions import surrogate_key
from martwright.operators import dimensions, facts, quality, trip_marts, trips
from cases import trip, trips_df
from datetime import datetime as T


def by_id(rows, key="trip_id"):
    return {r[key]: r for r in rows}


def test_single_declared_unit_case(spark):
    df = trips_df(spark, [trip(1, T(2024, 1, 1, 10, 0, 0), 2, "5.0", "100.0", "20.0", "120.0", 30)])
    (row,) = trips.clean_trips(df).collect()
    assert row.trip_id == 1 and row.tip_percentage == 20.0


def test_clean_strict_long_and_hours(spark):
    df = trips_df(spark)
    clean = by_id(trips.clean_trips(df).collect())
    assert sorted(clean) == [1, 2, 3, 6, 7]
    assert clean[1].tip_percentage == 14.38
    assert clean[2].tip_percentage == 1.01
    assert clean[3].tip_percentage == -20.0
    assert clean[6].tip_percentage is None
    assert clean[7].tip_percentage == 0.0
    assert sorted(r.trip_id for r in trips.strict_trips(df).collect()) == [2, 6, 7]
    assert [r.trip_id for r in trips.long_trips(trips.clean_trips(df)).collect()] == [2]
    hours = by_id(trips.trips_with_hours(df).collect())
    assert len(hours) == 7
    assert [hours[i].trip_duration_hour for i in range(1, 8)] == [0.0, 1.0, 1.0, 2.0, -1.0, None, 0.0]
    assert hours[5].tip_percentage is None
    assert hours[4].tip_percentage == 10.0


def test_daily_revenue_order_and_rounding(spark):
    rows = trip_marts.daily_revenue(trips.clean_trips(trips_df(spark))).collect()
    got = [(r.pickup_date, r.total_trips, r.total_revenue, r.avg_trip_distance, r.avg_tip_percentage) for r in rows]
    assert got == [
        (None, 1, D("8.00"), 2.0, 0.0),
        (date(2024, 1, 8), 1, None, 2.0, None),
        (date(2024, 1, 7), 1, D("4.00"), 1.0, -20.0),
        (date(2024, 1, 6), 2, D("203.84"), 10.01, 7.70),
    ]


def test_mean_is_rounded_once(spark):
    # 49,999 tips of 0.01% among 100,000 trips: the exact mean 0.0049999 rounds to 0.00,
    # while Spark's avg would first round it to 0.005000 and then to 0.01.
    from pyspark.sql import functions as F

    df = spark.range(100000).select(
        F.col("id").alias("trip_id"),
        F.lit(T(2024, 1, 2, 8, 0, 0)).cast("timestamp_ntz").alias("pickup_datetime"),
        F.lit(T(2024, 1, 2, 8, 5, 0)).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.lit(1).alias("passenger_count"),
        F.lit(D("1.00")).cast("decimal(10,2)").alias("trip_distance"),
        F.lit(D("100.00")).cast("decimal(10,2)").alias("fare_amount"),
        F.when(F.col("id") < 49999, D("0.01")).otherwise(D("0.00")).cast("decimal(10,2)").alias("tip_amount"),
        F.lit(D("100.00")).cast("decimal(10,2)").alias("total_amount"),
        F.lit(5).alias("trip_duration_min"),
        F.lit(T(2024, 1, 3, 2, 0, 0)).cast("timestamp_ntz").alias("loaded_at"),
    )
    (row,) = trip_marts.daily_revenue(trips.clean_trips(df)).collect()
    assert row.avg_tip_percentage == 0.0


def test_date_dimension_and_fact(spark):
    clean = trips.clean_trips(trips_df(spark))
    dates = {r.full_date: r for r in dimensions.trip_date_dim(clean).collect()}
    assert dates[date(2024, 1, 6)].day_of_week == 6 and dates[date(2024, 1, 6)].is_weekend
    assert dates[date(2024, 1, 7)].day_of_week == 0 and dates[date(2024, 1, 7)].is_weekend
    assert dates[date(2024, 1, 8)].day_of_week == 1 and not dates[date(2024, 1, 8)].is_weekend
    assert dates[None].is_weekend is False and dates[None].day_of_week is None
    assert dates[None].date_id == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    fact = by_id(facts.trip_fact(clean, dimensions.trip_date_dim(clean)).collect())
    assert fact[7].date_id is None
    assert fact[1].date_id == dates[date(2024, 1, 6)].date_id
    orphans = quality.trip_fact_orphan_dates(facts.trip_fact(clean, dimensions.trip_date_dim(clean)), dimensions.trip_date_dim(clean))
    assert [r.trip_id for r in orphans.collect()] == [7]


def test_surrogate_key_of_a_day(spark):
    (row,) = spark.sql("select date'2024-01-01' as d").select(surrogate_key("d").alias("k")).collect()
    assert row.k == "f867f4b1ba30bf4bbed342c32b89110c"


def test_negative_amounts_check(spark):
    rows = quality.negative_trip_amounts(trips.clean_trips(trips_df(spark))).collect()
    assert [r.trip_id for r in rows] == [3]


def test_duration_mismatch_and_load_lag(spark):
    df = trips_df(spark, [
        trip(1, T(2024, 1, 6, 10, 0, 0), 1, "1", "5", "1", "6", 59),
        (2, T(2024, 1, 6, 10, 0, 0), T(2024, 1, 6, 10, 1, 30), 1, D("1"), D("5"), D("1"), D("6"), 2, T(2024, 1, 9, 2, 0, 0)),
        (3, None, T(2024, 1, 6, 10, 1, 30), 1, D("1"), D("5"), D("1"), D("6"), None, None),
        (4, T(2024, 1, 6, 10, 1, 30), T(2024, 1, 6, 10, 0, 0), 1, D("1"), D("5"), D("1"), D("6"), -1, None),
    ])
    bad = {r.trip_id: r.computed_min for r in trip_marts.stored_duration_mismatch(df).collect()}
    assert bad == {2: 1}
    lag = {r.load_date: r for r in trip_marts.load_lag_profile(df).collect()}
    assert lag[date(2024, 1, 9)].max_lag_days == 3
    assert lag[None].rows == 2 and lag[None].max_lag_days is None


def test_trips_in_progress_counts_trips_from_earlier_hours(spark):
    def ride(start, end):
        return (T(2024, 1, 1, *start), T(2024, 1, 1, *end) if end else None)

    rides = [
        ride((7, 30), (9, 10)), ride((8, 0), (8, 20)), ride((8, 20), (8, 40)), ride((8, 20), (8, 30)), ride((8, 35), (8, 36)),
        ride((9, 10), (9, 20)), ride((10, 0), (10, 0)), ride((10, 5), None), ride((11, 0), (10, 0)),
    ]
    table = spark.createDataFrame(rides, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = [tuple(r) for r in trip_marts.trips_in_progress(table).orderBy("hour_start").collect()]
    assert found == [
        (T(2024, 1, 1, 7), 1, 1, T(2024, 1, 1, 7, 30)),
        (T(2024, 1, 1, 8), 4, 3, T(2024, 1, 1, 8, 20)),  # the trip that ends at 8:20 is gone, that from 7:30 still under way
        (T(2024, 1, 1, 9), 1, 1, T(2024, 1, 1, 9, 10)),
    ]
