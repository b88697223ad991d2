"""Landed trip files: parsing rules, the row gate, first-write-wins, reruns and resumes."""

from datetime import datetime as T
from decimal import Decimal as D
import os

import pandas as pd
from pyspark.sql import functions as F

from martwright.operators import ingest
from martwright.plans import trip_load
from martwright.sources.schemas import TRIP_CSV_FIELDS, TRIP_LINE_SCHEMA, TRIP_SCHEMA
from martwright.sources.tables import read_table, read_trip_csv
from tables import data_dir, same_rows

GOOD = ["101", "2024-01-05 03:00:00", "2024-01-05 03:10:00", "1", "2.50", "10.00", "1.00", "11.00"]
RECEIVED = T(2024, 1, 6, 2, 0, 0)


def line(n, fields, source="landing/a.csv", received=RECEIVED):
    return (source, n, received, *fields)


def with_field(name, value, base=GOOD):
    out = list(base)
    out[TRIP_CSV_FIELDS.index(name)] = value
    return out


def lines_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_LINE_SCHEMA)


def test_field_rules(spark):
    cases = {
        1: (GOOD, None),
        2: (with_field("pickup_datetime", "2024-1-5 3:04:05"), None),
        3: (with_field("passenger_count", " 2 "), None),
        4: (with_field("fare_amount", "12"), None),
        5: (with_field("pickup_datetime", "2024-02-30 03:04:05"), "pickup_datetime"),
        6: (with_field("pickup_datetime", "2024-01-05"), "pickup_datetime"),
        7: (with_field("dropoff_datetime", "2024-01-05T03:04:05"), "dropoff_datetime"),
        8: (with_field("passenger_count", "2.0"), "passenger_count"),
        9: (with_field("tip_amount", ""), "tip_amount"),
        10: (with_field("tip_amount", None), "tip_amount"),
        11: (with_field("fare_amount", "nan"), "fare_amount"),
        12: (with_field("fare_amount", "1e9"), "fare_amount"),
        13: (with_field("fare_amount", "1_0"), "fare_amount"),
        14: (with_field("total_amount", "12.00 USD"), "total_amount"),
        15: (with_field("total_amount", "123456789.00"), "total_amount"),
        16: (with_field("trip_distance", "1.005"), "trip_distance"),
        17: (with_field("trip_id", "12a"), "trip_id"),
        # Arabic-Indic digits: made up for the test to check that only ASCII digits parse.
        18: (with_field("pickup_datetime", "٢٠٢٤-01-05 03:04:05"), "pickup_datetime"),
        19: (with_field("trip_id", "99999999999999999999"), "trip_id"),
        20: (with_field("trip_id", None, with_field("fare_amount", "x")), "trip_id"),
        21: (with_field("passenger_count", "N/A"), "passenger_count"),
    }
    rows = lines_df(spark, [line(n, f) for n, (f, _) in cases.items()])
    rejected = {r.line_number: r.reject_reason for r in ingest.rejected_trip_lines(rows).collect()}
    parsed = {r.line_number: r for r in ingest.parsed_trip_lines(rows).collect()}
    for n, (_, reason) in cases.items():
        assert rejected.get(n) == reason, n
        assert (n in parsed) == (reason is None), n
    assert parsed[2].pickup_datetime == T(2024, 1, 5, 3, 4, 5)
    assert parsed[3].passenger_count == 2
    assert parsed[4].fare_amount == D("12.00")
    assert parsed[1].loaded_at == RECEIVED and parsed[1].trip_duration_min == 10


def test_durations_truncate_toward_zero_and_ignore_the_session_zone(spark):
    rows = lines_df(spark, [
        line(1, with_field("dropoff_datetime", "2024-01-05 03:01:30")),
        line(2, with_field("dropoff_datetime", "2024-01-05 02:58:30")),
        line(3, with_field("pickup_datetime", "2024-03-10 01:30:00", with_field("dropoff_datetime", "2024-03-10 02:30:00"))),
    ])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.line_number: r.trip_duration_min for r in ingest.parsed_trip_lines(rows).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {1: 1, 2: -1, 3: 60}


def _stored(spark, ids):
    return spark.createDataFrame(
        [(i, None, None, 1, D("1.00"), D("9.99"), D("0.00"), D("9.99"), 0, T(2024, 1, 1)) for i in ids], TRIP_SCHEMA
    )


def _file(name, n_lines, received, first_id=1000, bad=()):
    rows = []
    for n in range(1, n_lines + 1):
        fields = with_field("trip_id", str(first_id + n))
        if n in bad:
            fields = with_field("fare_amount", "nan", fields)
        rows.append(line(n, fields, name, received))
    return rows


def test_gate_first_write_wins_and_report(spark):
    a = _file("a.csv", 100, T(2024, 1, 6), bad={5, 6})
    # Line 101 repeats the id of line 1 with another fare: the lower line wins.
    a.append(line(101, with_field("trip_id", "1001", with_field("fare_amount", "99.00")), "a.csv", T(2024, 1, 6)))
    small = _file("small.csv", 99, T(2024, 1, 5), first_id=5000)
    later = _file("later.csv", 100, T(2024, 1, 7), first_id=1050)
    rows = lines_df(spark, a + small + later)
    stored = _stored(spark, [1002])
    plan = ingest.plan_trip_load(rows, stored)
    report = {r.source_file: r for r in plan.report.collect()}
    assert report["small.csv"].status == "INSUFFICIENT_DATA" and report["small.csv"].rows_inserted == 0
    ra = report["a.csv"]
    assert (ra.rows_read, ra.rows_rejected, ra.rows_duplicate, ra.rows_already_stored, ra.rows_inserted) == (101, 2, 1, 1, 97)
    rl = report["later.csv"]
    assert (rl.rows_read, rl.rows_rejected, rl.rows_duplicate, rl.rows_already_stored, rl.rows_inserted) == (100, 0, 0, 50, 50)
    inserted = {r.trip_id: r for r in plan.inserted.collect()}
    assert inserted[1001].fare_amount == D("10.00")
    assert 1002 not in inserted and 5001 not in inserted
    assert inserted[1051].loaded_at == T(2024, 1, 6)
    assert sum(r.rows_inserted for r in report.values()) == len(inserted)


def test_job_rerun_and_resume(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lines = read_table(spark, folder, "trip_csv")
    trips = read_table(spark, folder, "taxi_trips")
    store = trip_load.LoadStore(os.path.join(scratch_dir, "full"))
    trip_load.create_store(spark, store, trips)
    trip_load.ingest_trip_files(spark, lines, store, "r1", created_at=T(2024, 4, 1))
    done = trip_load.read_store(spark, store)
    expected = ingest.load_trip_lines(lines, trips)
    ok, msg = same_rows([tuple(r) for r in done["trips"].collect()], [tuple(r) for r in expected.collect()])
    assert ok, msg
    # A second run over the same files changes nothing.
    trip_load.ingest_trip_files(spark, lines, store, "r2", created_at=T(2024, 4, 2))
    again = trip_load.read_store(spark, store)
    assert again["trips"].count() == done["trips"].count()
    assert again["run_log"].count() == lines.select("source_file").distinct().count()
    # A run that stopped after appending trips but before logging resumes cleanly.
    partial = trip_load.LoadStore(os.path.join(scratch_dir, "partial"))
    done["trips"].write.parquet(partial.trips)
    done["load_report"].write.parquet(partial.report)
    trip_load.ingest_trip_files(spark, lines, partial, "r3", created_at=T(2024, 4, 3))
    resumed = trip_load.read_store(spark, partial)
    for name in ("trips", "load_report", "rejected_lines"):
        ok, msg = same_rows([tuple(r) for r in resumed[name].collect()], [tuple(r) for r in done[name].collect()])
        assert ok, (name, msg)
    assert sorted(r.status for r in resumed["run_log"].collect()) == sorted(r.status for r in done["run_log"].collect())


def test_load_reads_its_lines_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)
    lines = lines_df(spark, _file("a.csv", 150, T(2024, 1, 6), bad={3}))

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    store = trip_load.LoadStore(f"{scratch_dir}/store")
    trip_load.ingest_trip_files(spark, lines.mapInArrow(count, lines.schema), store, "run")
    assert read.value == 150
    assert trip_load.read_store(spark, store)["trips"].count() == 149


def test_csv_reader_round_trip(spark, scratch_dir):
    folder = data_dir("sf0.001")
    table = pd.read_parquet(os.path.join(folder, "trip_csv.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    order = list(reversed(TRIP_CSV_FIELDS))  # header order differs from the field order
    manifest = []
    for name, part in table.groupby("source_file"):
        path = os.path.join(landing, os.path.basename(name))
        part.sort_values("line_number")[order].to_csv(path, index=False)
        manifest.append((f"file:{path}", part["received_at"].iloc[0].to_pydatetime()))
    received = spark.createDataFrame(manifest, "source_file string, received_at timestamp_ntz")
    got = read_trip_csv(spark, landing, received=received).withColumn("source_file", F.element_at(F.split("source_file", "/"), -1))
    expected = read_table(spark, folder, "trip_csv").withColumn("source_file", F.element_at(F.split("source_file", "/"), -1))
    blank_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in TRIP_CSV_FIELDS]
    exp = expected.select("source_file", "line_number", "received_at", *blank_to_null)
    ok, msg = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in exp.collect()])
    assert ok, msg


def test_insert_new_keeps_stored_rows_and_first_batch_row(spark):
    from martwright.operators.history import insert_new

    target = spark.createDataFrame([(1, "stored")], "k int, v string")
    batch = spark.createDataFrame([(1, 1, "new"), (2, 3, "later"), (2, 2, "first"), (None, 1, "no key")], "k int, pos int, v string")
    got = sorted(tuple(r) for r in insert_new(target, batch, "k", ["pos"]).collect())
    assert got == [(2, 2, "first")]


def test_parse_trips_stamps_the_load_time_and_load_stats(spark):
    rows = lines_df(spark, [line(1, GOOD), line(2, with_field("fare_amount", "nan"))])
    (row,) = ingest.parse_trips(rows, T(2024, 2, 1, 5, 0, 0)).collect()
    assert row.trip_id == 101 and row.loaded_at == T(2024, 2, 1, 5, 0, 0)
    report = ingest.plan_trip_load(lines_df(spark, _file("a.csv", 100, T(2024, 1, 6), bad={3})), _stored(spark, [])).report
    (stats,) = ingest.load_stats(report).collect()
    assert (stats.files, stats.rows_read, stats.rows_rejected, stats.rows_inserted) == (1, 100, 1, 99)


def test_append_run_log(spark, scratch_dir):
    from datetime import date

    from martwright.sources.sinks import append_run_log

    target = os.path.join(scratch_dir, "log")
    append_run_log(spark, target, "r1", date(2024, 1, 1), "COMPLETE", T(2024, 1, 1, 3, 0, 0))
    append_run_log(spark, target, "r2", date(2024, 1, 2), "INSUFFICIENT_DATA", T(2024, 1, 2, 3, 0, 0))
    assert sorted(r.status for r in spark.read.parquet(target).collect()) == ["COMPLETE", "INSUFFICIENT_DATA"]


def test_csv_landing_time_defaults_to_the_file_time_in_utc(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    path = os.path.join(landing, "a.csv")
    with open(path, "w") as out:
        out.write(",".join(TRIP_CSV_FIELDS) + "\n" + ",".join(GOOD) + "\n")
    stamp = T(2024, 3, 10, 7, 30, 0)
    epoch = (stamp - T(1970, 1, 1)).total_seconds()
    os.utime(path, (epoch, epoch))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        (row,) = read_trip_csv(spark, landing).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.received_at == stamp and row.line_number == 1 and row.trip_id == "101"
