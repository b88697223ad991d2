"""Published marts read back equal to their queries; the report and the checks behave."""

from datetime import datetime as T

from martwright.operators import quality
from martwright.plans import order_marts, quality_report, trip_marts
from martwright.sources.sinks import read_published
from martwright.sources.tables import read_table
from tables import data_dir, same_rows
from cases import trip, trips_df


def test_trip_marts_publish_and_read_back(spark, scratch_dir):
    folder = data_dir("odd")
    trips, zones = read_table(spark, folder, "taxi_trips"), read_table(spark, folder, "taxi_zones")
    report = {r.object_name: (r.kind, r.row_count) for r in trip_marts.refresh_trip_marts(spark, trips, zones, scratch_dir).collect()}
    models = trip_marts.build_trip_marts(trips, zones)
    assert set(report) == set(models) | {"incremental_trips"}
    for name, df in models.items():
        assert report[name][1] == df.count()
        stored = spark.table(name) if report[name][0] == "view" else read_published(spark, f"{scratch_dir}/{name}")
        ok, msg = same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in df.collect()])
        assert ok, (name, msg)
    # A rerun on unchanged input publishes the same contents.
    again = {r.object_name: (r.kind, r.row_count) for r in trip_marts.refresh_trip_marts(spark, trips, zones, scratch_dir).collect()}
    assert again == report


def test_order_marts_publish_and_read_back(spark, scratch_dir):
    orders = read_table(spark, data_dir("odd"), "order_items")
    report = {r.object_name: r.row_count for r in order_marts.refresh_order_marts(spark, orders, scratch_dir).collect()}
    for name, df in order_marts.build_order_marts(orders).items():
        assert report[name] == df.count()


def test_quality_report_passes_and_fails(spark):
    folder = data_dir("sf0.01")
    report = {r.test_name: (r.failures, r.status) for r in quality_report.quality_report(
        read_table(spark, folder, "taxi_trips"), read_table(spark, folder, "order_items")).collect()}
    assert len(report) == 17
    assert report["unique:clean_trips.trip_id"] == (0, "pass")
    assert report["unique:order_fact.order_id"][1] == "fail"
    assert all(status == ("pass" if n == 0 else "fail") for n, status in report.values())


def test_freshness_thresholds(spark):
    newest = T(2024, 1, 10, 0, 0, 0)
    df = trips_df(spark, [trip(1, None, 1, "1", "1", "1", "1", 1, newest)])
    grades = {}
    for label, clock in [("6h", T(2024, 1, 10, 6, 0, 0)), ("6h1s", T(2024, 1, 10, 6, 0, 1)),
                         ("24h", T(2024, 1, 11, 0, 0, 0)), ("24h1s", T(2024, 1, 11, 0, 0, 1))]:
        (row,) = quality.check_freshness(df, "loaded_at", clock).collect()
        grades[label] = row.status
    assert grades == {"6h": "pass", "6h1s": "warn", "24h": "warn", "24h1s": "error"}
    (empty,) = quality.check_freshness(df.limit(0), "loaded_at", newest).collect()
    assert (empty.newest_loaded_at, empty.age_seconds, empty.status) == (None, None, "error")


def test_row_count_gate_and_table_diff(spark):
    df = spark.range(100)
    assert quality.check_row_count(df.limit(99)).first().passes is False
    assert quality.check_row_count(df).first().passes is True
    diff = quality.diff_expected(df.where("id < 3"), df.where("id in (1, 2, 5)"))
    assert sorted(tuple(r) for r in diff.collect()) == [(0, "unexpected", 0, 1), (5, "missing", 1, 0)]


def test_table_diff_counts_repeated_rows_and_nulls(spark):
    expected = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "k int, v string")
    actual = spark.createDataFrame([("x", None, 1), ("x", "a", 2), ("x", "a", 2), ("y", "a", 2), ("x", "b", 3)], "more string, v string, k int")
    diff = quality.diff_expected(actual, expected)
    assert sorted(tuple(r) for r in diff.collect()) == [(1, None, "missing", 2, 1), (2, "a", "unexpected", 1, 3)]
    assert quality.diff_expected(expected, expected).isEmpty()


def test_column_null_counts(spark):
    df = trips_df(spark)
    got = {r.column_name: (r.null_rows, r.total_rows) for r in quality.column_null_counts({"t": df}).collect()}
    assert got["tip_amount"] == (1, 7) and got["pickup_datetime"] == (1, 7) and got["trip_id"] == (0, 7)
