"""The daily schedule as one job: load, correct, rebuild, record history, test, grade freshness.

Steps, in order:

1. load the landed trip files into the load store (gated, parsed, first write wins);
2. apply outside corrections to the stored trips and store the result as the next
   version of the current trip table;
3. rebuild the trip marts (views, tables and the incremental fact) from it;
4. rebuild the order star schema;
5. add the day's versions to the trip change history;
6. run the declared data tests and grade the freshness of the current trips.

Each step stores its tables under ``location``; the summary has one row per
published object.  Running the job again on the same inputs publishes the
same contents, since every step is a full refresh or an idempotent update.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import history, quality
from martwright.plans import order_marts, quality_report, trip_load, trip_marts
from martwright.sources import versions
from martwright.sources.buckets import BucketedTable
from martwright.sources.sinks import publish_table, read_published

SUMMARY_SCHEMA = "step string, object_name string, kind string, row_count bigint, status string"


def nightly_run(
    spark: SparkSession,
    lines: DataFrame,
    trips_base: str,
    corrections: DataFrame,
    orders: DataFrame,
    zones: DataFrame,
    location: str,
    run_id: str,
    as_of: datetime,
) -> DataFrame:
    """Run the daily schedule and return its summary (see the module docstring)."""
    rows = []
    store = trip_load.LoadStore(f"{location}/load", base=trips_base)
    trip_load.ingest_trip_files(spark, lines, store, run_id, created_at=as_of)
    loaded = trip_load.read_store(spark, store)
    for name in ("trips", "run_log", "rejected_lines"):
        rows.append(("load", name, "table", loaded[name].count(), "COMPLETE"))
    rows += [
        ("load", f"file:{r.source_file}", "file", r.rows_inserted, r.status)
        for r in loaded["load_report"].join(loaded["run_log"].where(F.col("run_id").startswith(f"{run_id}/")), "source_file", "left_semi").collect()
    ]

    current_at = versions.next_version(spark, f"{location}/current_trips")
    winning_at = versions.next_version(spark, f"{location}/winning_corrections")
    history.winning_corrections(loaded["trips"], corrections).write.parquet(winning_at)
    history.replaced(loaded["trips"], spark.read.parquet(winning_at)).write.mode("errorifexists").parquet(current_at)
    current = spark.read.parquet(current_at)
    rows.append(("correct", "current_trips", "table", current.count(), "COMPLETE"))

    trip_report = trip_marts.refresh_trip_marts(spark, current, zones, f"{location}/trip_marts")
    rows += [("trip_marts", r.object_name, r.kind, r.row_count, "COMPLETE") for r in trip_report.collect()]
    order_report = order_marts.refresh_order_marts(spark, orders, f"{location}/order_marts")
    rows += [("order_marts", r.object_name, r.kind, r.row_count, "COMPLETE") for r in order_report.collect()]

    past = trip_marts.update_history(current, BucketedTable(f"{location}/history", "trip_id"))
    rows.append(("history", "trip_history", "table", past.count(), "COMPLETE"))

    fact = read_published(spark, f"{location}/order_marts/order_fact")
    tests = publish_table(quality_report.quality_report(current, orders, fact), f"{location}/quality_report")
    rows += [("tests", r.test_name, "test", r.failures, r.status) for r in tests.collect()]
    (fresh,) = quality.check_freshness(current, "loaded_at", as_of).collect()
    rows.append(("freshness", "current_trips", "check", fresh.age_seconds, fresh.status))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
