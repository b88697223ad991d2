"""The daily schedule publishes consistent objects and a rerun changes no published content."""

from martwright.operators import facts
from martwright.plans import nightly, warehouse
from martwright.sources.tables import read_table
from tables import data_dir


def test_nightly_run_twice(spark, scratch_dir):
    folder = data_dir("sf0.001")
    args = dict(
        lines=read_table(spark, folder, "trip_csv"),
        trips_base=f"{folder}/taxi_trips.parquet",
        corrections=read_table(spark, folder, "trip_corrections"),
        orders=read_table(spark, folder, "order_items"),
        zones=read_table(spark, folder, "taxi_zones"),
        location=scratch_dir,
        as_of=warehouse.FRESHNESS_AS_OF,
    )
    first = {(r.step, r.object_name): (r.row_count, r.status) for r in nightly.nightly_run(spark, run_id="n1", **args).collect()}
    assert first[("load", "trips")][0] == warehouse.ingest_trip_files(spark, folder).count()
    assert first[("order_marts", "order_fact")][0] == warehouse.order_fact(spark, folder).count()
    assert len([k for k in first if k[0] == "tests"]) == 17
    second = {(r.step, r.object_name): (r.row_count, r.status) for r in nightly.nightly_run(spark, run_id="n2", **args).collect()}
    # The second run loads no file again; every published table keeps its contents.
    assert not [k for k in second if k[1].startswith("file:")]
    for key, value in first.items():
        if key[0] in ("trip_marts", "order_marts", "tests", "correct") or key == ("load", "trips"):
            assert second[key] == value, key
    assert second[("history", "trip_history")] == first[("history", "trip_history")]


def test_nightly_run_looks_for_ambiguous_order_keys_once(spark, scratch_dir, monkeypatch):
    folder, keys, found = data_dir("sf0.001"), [], facts._repeated_keys
    monkeypatch.setattr(facts, "_repeated_keys", lambda dimension, key: keys.append(key) or found(dimension, key))
    tables = {name: read_table(spark, folder, table) for name, table in {
        "lines": "trip_csv", "corrections": "trip_corrections", "orders": "order_items", "zones": "taxi_zones"
    }.items()}
    nightly.nightly_run(
        spark, **tables, trips_base=f"{folder}/taxi_trips.parquet", location=scratch_dir, run_id="n", as_of=warehouse.FRESHNESS_AS_OF
    )
    assert keys == ["customer_id", "product_id"]
