"""The load equals a file-by-file loop on generated landings with repeats, rejects, redeliveries and gates."""

from datetime import datetime as T, timedelta

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from martwright.operators import ingest
from martwright.sources.schemas import TRIP_LINE_SCHEMA, TRIP_SCHEMA

GOOD = ["2024-01-05 03:00:00", "2024-01-05 03:10:00", "1", "2.50", "10.00", "1.00", "11.00"]


def sequential_load(files, stored_ids, min_rows):
    """Load files one at a time in landing order, as a plain loop."""
    stored = set(stored_ids)
    inserted, report = {}, {}
    for received, name, lines in sorted(files, key=lambda f: (f[0], f[1])):
        if len(lines) < min_rows:
            report[name] = (len(lines), 0, 0, 0, 0, "INSUFFICIENT_DATA")
            continue
        rejected = duplicate = already = added = 0
        seen = set()
        for number, trip_id, fare in lines:
            if trip_id is None or fare is None:
                rejected += 1
            elif trip_id in seen:
                duplicate += 1
            elif trip_id in stored:
                seen.add(trip_id)
                already += 1
            else:
                seen.add(trip_id)
                stored.add(trip_id)
                inserted[trip_id] = (fare, received)
                added += 1
        report[name] = (len(lines), rejected, duplicate, already, added, "COMPLETE")
    return inserted, report


line_st = st.tuples(st.one_of(st.none(), st.integers(1, 12)), st.one_of(st.none(), st.sampled_from(["5.00", "6.00", "7.50"])))
file_st = st.tuples(st.integers(0, 3), st.lists(line_st, min_size=1, max_size=9))
landing_st = st.tuples(st.lists(file_st, min_size=1, max_size=5), st.lists(st.integers(1, 12), max_size=4), st.integers(1, 4))


@settings(max_examples=6, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(landing_st)
def test_load_equals_file_by_file_loop(spark, landing):
    specs, stored_ids, min_rows = landing
    files, rows = [], []
    for i, (day, lines) in enumerate(specs):
        received = T(2024, 1, 6) + timedelta(days=day)
        name = f"f{i}.csv"
        numbered = [(n + 1, tid, fare) for n, (tid, fare) in enumerate(lines)]
        files.append((received, name, numbered))
        for n, tid, fare in numbered:
            trip_text = None if tid is None else f" {tid} "
            rows.append((name, n, received, trip_text, GOOD[0], GOOD[1], GOOD[2], GOOD[3], fare or "x", GOOD[5], GOOD[6]))
    lines_df = spark.createDataFrame(rows, TRIP_LINE_SCHEMA)
    stored = spark.createDataFrame(
        [(i, None, None, 1, None, None, None, None, 0, T(2024, 1, 1)) for i in set(stored_ids)], TRIP_SCHEMA
    )
    plan = ingest.plan_trip_load(lines_df, stored, min_rows)
    expected_rows, expected_report = sequential_load(files, stored_ids, min_rows)
    got_rows = {r.trip_id: (f"{r.fare_amount:.2f}", r.loaded_at) for r in plan.inserted.collect()}
    assert got_rows == expected_rows
    got_report = {
        r.source_file: (r.rows_read, r.rows_rejected, r.rows_duplicate, r.rows_already_stored, r.rows_inserted, r.status)
        for r in plan.report.collect()
    }
    assert got_report == expected_report
