"""Nightly rebuild of the trip views, dimensions, facts and revenue marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import dimensions, facts, history, trip_marts, trips
from martwright.sources import versions
from martwright.sources.buckets import BucketedTable
from martwright.sources.sinks import publish_table, publish_view

REPORT_SCHEMA = "object_name string, kind string, row_count bigint"


def build_trip_marts(trip_rows: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """Every trip model, lazily, keyed by its published name."""
    clean = trips.clean_trips(trip_rows)
    dates = dimensions.trip_date_dim(clean)
    return {
        "clean_trips": clean,
        "strict_trips": trips.strict_trips(trip_rows),
        "trips_with_hours": trips.trips_with_hours(trip_rows),
        "daily_revenue": trip_marts.daily_revenue(clean),
        "long_trip_revenue": trip_marts.long_trip_revenue(trips.long_trips(clean)),
        "trip_date_dim": dates,
        "trip_fact": facts.trip_fact(clean, dates),
        "location_dim": dimensions.location_dim(zones),
    }


VIEWS = ("clean_trips", "strict_trips", "trips_with_hours")


def update_incremental(spark: SparkSession, source: DataFrame, location: str) -> DataFrame:
    """Create the incremental trip fact at ``location`` or apply one more run to it.

    The new state is written as the next version, then read back; a rerun
    with an unchanged source writes a version with the same rows.
    """
    current = versions.current_version(spark, location)
    target = spark.read.parquet(current) if current else None
    out = versions.next_version(spark, location)
    history.incremental_trips(source, target).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def update_history(source: DataFrame, table: BucketedTable) -> DataFrame:
    """Create the trip history in ``table`` or apply one more snapshot run over ``source`` to it.

    Only the keys and times of the stored versions are read to find what
    changed. Then the buckets that hold a changed trip are rewritten; a rerun
    over an unchanged source writes nothing.
    """
    spark = source.sparkSession
    if not table.exists(spark):
        table.replace(history.snapshot_history(source))
        return table.read(spark)
    changes = history.snapshot_changes(source, table.read(spark))
    stored = versions.next_version(spark, f"{table.location}/changes")
    changes.write.parquet(stored)
    table.update(spark.read.schema(changes.schema).parquet(stored), lambda past, new: history.snapshot_history(new, past))
    return table.read(spark)


def refresh_trip_marts(spark: SparkSession, trip_rows: DataFrame, zones: DataFrame, location: str) -> DataFrame:
    """Publish the trip marts under ``location`` and report each object with its row count.

    Views are registered in the session; tables are fully replaced; the
    incremental fact is created on the first run and updated afterwards.
    """
    models = build_trip_marts(trip_rows, zones)
    rows = []
    for name, df in models.items():
        if name in VIEWS:
            published, kind = publish_view(df, name), "view"
        else:
            published, kind = publish_table(df, f"{location}/{name}"), "table"
        rows.append((name, kind, published.count()))
    incremental = update_incremental(spark, trip_rows, f"{location}/incremental_trips")
    rows.append(("incremental_trips", "incremental", incremental.count()))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
