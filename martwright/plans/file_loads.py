"""Loads of delivered text files: the zone lookup, the order export and trip files with a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.trip_load import LoadStore, ingest_trip_files
from martwright.sources.schemas import RAW_TABLES
from martwright.sources.sinks import publish_table
from martwright.sources.tables import load_seed, read_source, read_trip_csv


def load_zones(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Replace the stored zone lookup by the rows of its CSV file; a zone no longer in the file is gone."""
    return publish_table(load_seed(spark, path, RAW_TABLES["taxi_zones"]), target)


def load_orders(spark: SparkSession, export: str, target: str, options: dict[str, str]) -> DataFrame:
    """Replace the stored order table by a delimited export with a header line.

    ``options`` describe the export to Spark's CSV reader: separator, quote
    sign, NULL mark.  With ``multiLine`` a part file is read by one task, so a
    large export should come in many part files.
    """
    rows = read_source(spark, export, RAW_TABLES["order_items"], "csv", {"header": "true", **options})
    return publish_table(rows, target)


def load_trip_files(spark: SparkSession, path: str, manifest: DataFrame, store: LoadStore, run_id: str) -> LoadStore:
    """Load the trip CSV files under ``path`` that a landing manifest lists.

    ``manifest`` holds ``file`` (Spark's URI of the file), ``source_file`` (the
    name under which it was delivered, which also orders files that landed
    together) and ``received_at``.  Each file is read by its own header.
    """
    lines = read_trip_csv(spark, path).drop("received_at").withColumnRenamed("source_file", "file")
    fields = [c for c in lines.columns if c != "file"]
    landed = lines.join(manifest.select("file", "source_file", "received_at"), "file")
    return ingest_trip_files(spark, landed.select("source_file", "received_at", *fields), store, run_id)
