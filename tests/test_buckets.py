"""Tables stored in buckets: updates touch only what changes, and the streamed tables equal the daily replays."""

from datetime import datetime as T, timedelta

import pytest

from cases import trip, trips_df
from martwright.operators import history
from martwright.plans.trip_marts import update_history
from martwright.sources.buckets import BucketedTable
from martwright.streaming.history import apply_corrections, history_table, incremental_table, start_history
from tables import same_rows

DAY = T(2024, 1, 10, 2, 0, 0)


def row(trip_id, fare, day, hour=0):
    return trip(trip_id, T(2024, 1, 9, 8, 0, 0), 1, "3.00", fare, "1.00", fare, 10, DAY + timedelta(days=day, hours=hour))


def rows(table, columns=None):
    return [tuple(r) for r in table.select(*(columns or table.columns)).collect()]


def test_a_run_rewrites_only_buckets_that_change(spark, scratch_dir):
    trips = trips_df(spark, [row(i, "10", 0) for i in range(200)])
    table = BucketedTable(f"{scratch_dir}/history", "trip_id", 16)
    update_history(trips, table)
    before = set(table.read(spark).inputFiles())
    changed = trips_df(spark, [row(3, "12", 1), row(900, "9", 1), row(4, "11", -1)])  # the last one is older than the stored row
    touched = set(table.touched(trips_df(spark, [row(3, "12", 1), row(900, "9", 1)])))
    updated = update_history(changed, table)
    ok, msg = same_rows(rows(updated), rows(history.snapshot_history(changed, history.snapshot_history(trips)), updated.columns))
    assert ok, msg
    kept = before & set(updated.inputFiles())
    assert {int(name.split("key_bucket=")[1].split("/")[0]) for name in before - kept} == touched
    again = update_history(changed, table)
    assert set(again.inputFiles()) == set(updated.inputFiles())


def test_an_update_that_stops_leaves_the_table_as_it_was(spark, scratch_dir):
    table = BucketedTable(f"{scratch_dir}/history", "trip_id", 4)
    trips = trips_df(spark, [row(i, "10", 0) for i in range(20)])
    update_history(trips, table)

    def failing(past, new):
        raise RuntimeError("stopped for the test")

    with pytest.raises(RuntimeError):
        table.update(trips, failing)
    spark.range(3).write.parquet(f"{scratch_dir}/history/rows/v00002/unfinished")  # what a lost job may leave behind
    assert table.read(spark).count() == 20
    update_history(trips_df(spark, [row(1, "12", 1)]), table)
    assert table.read(spark).count() == 21


def test_a_table_without_rows(spark, scratch_dir):
    table = BucketedTable(f"{scratch_dir}/history", "trip_id", 4)
    assert update_history(trips_df(spark, []), table).count() == 0
    assert update_history(trips_df(spark, [row(1, "12", 1)]), table).count() == 1


@pytest.mark.parametrize("cuts", [[12], [1, 2, 5, 9], [3, 3, 4, 12]])
def test_corrections_give_the_same_tables_however_they_arrive(spark, scratch_dir, cuts):
    trips = trips_df(spark, [row(1, "10", 0), row(2, "20", 3), row(3, "0", 0), row(4, "40", 1)])
    corrections = [
        row(1, "11", 1), row(1, "12", 1, 5), row(1, "13", 4), row(2, "21", 2), row(2, "22", 3, 1), row(3, "30", 5),
        row(3, "31", 2), row(4, "0", 5), row(5, "50", 2), row(5, "51", 6), row(1, "12", 1, 5), row(6, "0", 7),
    ]
    start_history(trips, f"{scratch_dir}/tables")
    for low, high in zip([0, *cuts], [*cuts, 12]):
        batch = trips_df(spark, corrections[low:high])
        for _ in range(2 if low == 3 else 1):  # a batch may run twice
            apply_corrections(batch, f"{scratch_dir}/tables")
    everything = trips_df(spark, corrections)
    expected = history.replay_snapshot_by_day(trips, everything)
    ok, msg = same_rows(rows(history_table(spark, f"{scratch_dir}/tables")), rows(expected))
    assert ok, msg
    columns = history.INCREMENTAL_COLUMNS
    expected = history.replay_incremental_by_day(trips, everything)
    ok, msg = same_rows(rows(incremental_table(spark, f"{scratch_dir}/tables"), columns), rows(expected, columns))
    assert ok, msg
