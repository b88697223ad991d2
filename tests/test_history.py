"""Incremental fact and change history: the two-run scenario, reruns and day-by-day replays."""

from datetime import datetime as T, timedelta

from pyspark.sql import functions as F

from martwright.functions import calendar_day
from martwright.operators import history
from cases import trip, trips_df
from tables import data_dir, same_rows
from martwright.sources.schemas import TRIP_SCHEMA
from martwright.sources.tables import read_table
from martwright.streaming import history as stream_history

T1, T2, T3 = T(2024, 1, 10, 2, 0, 0), T(2024, 1, 11, 2, 0, 0), T(2024, 1, 12, 2, 0, 0)
PICKUP = T(2024, 1, 9, 8, 0, 0)


def row(trip_id, fare, loaded):
    return trip(trip_id, PICKUP, 1, "3.00", fare, "1.00", fare, 10, loaded)


RUN1 = [row(1, "10", T1), row(2, "20", T2), row(3, "30", T1), row(6, "60", T1)]
RUN2 = [row(1, "11", T3), row(2, "21", T2), row(4, "40", T2), row(5, "50", T3), row(6, "0", T3)]


def test_incremental_two_runs(spark):
    first = history.incremental_trips(trips_df(spark, RUN1))
    second = history.incremental_trips(trips_df(spark, RUN2), first)
    got = {r.trip_id: float(r.fare_amount) for r in second.collect()}
    assert got == {1: 11.0, 2: 20.0, 3: 30.0, 5: 50.0, 6: 60.0}
    again = history.incremental_trips(trips_df(spark, RUN2), second)
    ok, msg = same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in second.collect()])
    assert ok, msg


def test_empty_target_is_a_first_run(spark):
    empty = history.incremental_trips(trips_df(spark, RUN1)).limit(0)
    out = history.incremental_trips(trips_df(spark, RUN1), empty)
    assert out.count() == 4


def test_snapshot_two_runs(spark):
    first = history.snapshot_history(trips_df(spark, RUN1))
    second = history.snapshot_history(trips_df(spark, RUN2), first)
    got = sorted((r.trip_id, float(r.fare_amount), r.valid_from, r.valid_to) for r in second.collect())
    assert got == [
        (1, 10.0, T1, T3), (1, 11.0, T3, None),
        (2, 20.0, T2, None),
        (3, 30.0, T1, None),
        (4, 40.0, T2, None),
        (5, 50.0, T3, None),
        (6, 0.0, T3, None), (6, 60.0, T1, T3),
    ]
    rerun = history.snapshot_history(trips_df(spark, RUN2), second)
    ok, msg = same_rows([tuple(r) for r in rerun.collect()], [tuple(r) for r in second.collect()])
    assert ok, msg
    open_versions = second.where(F.col("valid_to").isNull()).groupBy("trip_id").count().where("count != 1")
    assert open_versions.count() == 0


def _daily_sources(spark, trips, corrections):
    days = sorted(r[0] for r in corrections.select(calendar_day("loaded_at")).distinct().collect())
    for day in days:
        upto = corrections.where(calendar_day("loaded_at") <= F.lit(day))
        yield day, history.corrected_source(trips, upto)


def _corrections_case(spark):
    """Stored trips and corrections over three days, with repeats, stale and invalid versions."""
    stored = [row(1, "10", T1), row(2, "20", T2), row(3, "30", T1), row(6, "60", T1),
              trip(8, PICKUP, 1, "3.00", "5", "1", "6", 10, None)]
    d1, d2, d3 = T(2024, 1, 13, 9, 0, 0), T(2024, 1, 14, 9, 0, 0), T(2024, 1, 15, 9, 0, 0)
    corr = [
        row(1, "11", d1), row(1, "12", d1 + timedelta(hours=3)), row(1, "13", d3),
        row(2, "21", T2), row(2, "22", T1),
        row(4, "40", T1 - timedelta(days=1)), row(4, "41", d2),
        row(5, "50", d2), row(5, "50", d2),
        row(6, "0", d1), row(6, "61", d3),
        row(7, "70", d1),
        row(8, "80", d2),
    ]
    return trips_df(spark, stored), trips_df(spark, corr)


def _brute_force_snapshot(spark, trips, corrections):
    state = history.snapshot_history(trips)
    state = spark.createDataFrame(state.collect(), state.schema)
    for _, source in _daily_sources(spark, trips, corrections):
        nxt = history.snapshot_history(source, state)
        state = spark.createDataFrame(nxt.collect(), nxt.schema)
    return state


def _brute_force_incremental(spark, trips, corrections):
    state = history.incremental_trips(trips)
    state = spark.createDataFrame(state.collect(), state.schema)
    for _, source in _daily_sources(spark, trips, corrections):
        nxt = history.incremental_trips(source, state)
        state = spark.createDataFrame(nxt.collect(), nxt.schema)
    return state


def test_snapshot_replay_equals_daily_loop(spark):
    trips, corrections = _corrections_case(spark)
    fast = history.replay_snapshot_by_day(trips, corrections).select(*history.HISTORY_COLUMNS)
    slow = _brute_force_snapshot(spark, trips, corrections).select(*history.HISTORY_COLUMNS)
    ok, msg = same_rows([tuple(r) for r in fast.collect()], [tuple(r) for r in slow.collect()])
    assert ok, msg


def test_incremental_replay_equals_daily_loop(spark):
    trips, corrections = _corrections_case(spark)
    fast = history.replay_incremental_by_day(trips, corrections).select(*history.INCREMENTAL_COLUMNS)
    slow = _brute_force_incremental(spark, trips, corrections)
    ok, msg = same_rows([tuple(r) for r in fast.collect()], [tuple(r) for r in slow.collect()])
    assert ok, msg


def test_replays_equal_daily_loop_on_sample(spark):
    folder = data_dir("sf0.001")
    trips, corrections = read_table(spark, folder, "taxi_trips"), read_table(spark, folder, "trip_corrections")
    fast = history.replay_snapshot_by_day(trips, corrections).select(*history.HISTORY_COLUMNS)
    slow = _brute_force_snapshot(spark, trips, corrections)
    ok, msg = same_rows([tuple(r) for r in fast.collect()], [tuple(r) for r in slow.collect()])
    assert ok, msg
    fast_inc = history.replay_incremental_by_day(trips, corrections).select(*history.INCREMENTAL_COLUMNS)
    slow_inc = _brute_force_incremental(spark, trips, corrections)
    ok, msg = same_rows([tuple(r) for r in fast_inc.collect()], [tuple(r) for r in slow_inc.collect()])
    assert ok, msg


def test_single_day_replay_equals_two_runs(spark):
    trips, corrections = _corrections_case(spark)
    one_day = corrections.withColumn("loaded_at", F.col("loaded_at")).where(calendar_day("loaded_at") == F.lit(T(2024, 1, 13).date()))
    fast = history.replay_snapshot_by_day(trips, one_day).select(*history.HISTORY_COLUMNS)
    two = history.snapshot_history(history.corrected_source(trips, one_day), history.snapshot_history(trips))
    ok, msg = same_rows([tuple(r) for r in fast.collect()], [tuple(r) for r in two.select(*history.HISTORY_COLUMNS).collect()])
    assert ok, msg


def test_newer_rows_and_upsert(spark):
    target = trips_df(spark, RUN1)
    newer = history.newer_rows(trips_df(spark, RUN2), target)
    assert sorted(r.trip_id for r in newer.collect()) == [1, 5, 6]
    merged = {r.trip_id: float(r.fare_amount) for r in history.upsert(target, trips_df(spark, RUN2), "trip_id").collect()}
    assert merged == {1: 11.0, 2: 21.0, 3: 30.0, 4: 40.0, 5: 50.0, 6: 0.0}


def test_first_versions_shuffle_no_trip_that_is_stored_once(spark):
    trips = trips_df(spark, RUN1)
    assert "Window" not in history.first_versions(trips)._jdf.queryExecution().toString()
    for rows in (RUN1, [*RUN1, RUN1[0]]):
        trips = trips_df(spark, rows)
        none = spark.createDataFrame([(None,)], "newest timestamp_ntz")
        replayed = history.mark_incremental(history.replay_snapshot_by_day(trips, trips.limit(0)), none)
        assert sorted(map(str, history.first_versions(trips).collect())) == sorted(map(str, replayed.collect()))


def test_corrections_rewrite_no_trip_that_stays_as_it_is(spark, tmp_path):
    """Two batches that touch every bucket store rows of the corrected trips only."""
    trips = spark.range(400).selectExpr("id as trip_id", "timestamp_ntz'2024-01-02 00:00:00' as loaded_at")
    for field in TRIP_SCHEMA:
        if field.name not in trips.columns:
            trips = trips.withColumn(field.name, F.lit(None).cast(field.dataType))
    trips = trips.select(*TRIP_SCHEMA.names)
    at = str(tmp_path / "tables")
    stream_history.start_history(trips, at)
    for day in (3, 4):
        changed = trips.where("trip_id < 60").withColumn("loaded_at", F.lit(f"2024-01-0{day} 00:00:00").cast("timestamp_ntz"))
        stream_history.apply_corrections(changed, at)
    stored = spark.read.option("recursiveFileLookup", "true").schema("trip_id long").parquet(at).where("trip_id is not null")
    assert stored.count() == 400 + 2 * 60 + 3 * 60
    versions = stream_history.history_table(spark, at)
    assert versions.count() == 400 + 2 * 60
    assert versions.where("valid_to is null").select("trip_id").distinct().count() == 400
