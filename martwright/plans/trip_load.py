"""The landed-file load: gate, parse, quarantine, insert new trips, log every file.

A load store is one folder holding four tables:

* ``trips`` - the stored trip table (append-only);
* ``rejected_lines`` - quarantined lines with their reason;
* ``load_report`` - line counts per file;
* ``run_log`` - one entry per processed file.

A file counts as processed once its run-log entry exists.  Every step is
safe to repeat: the report of a file is written once and reused, trip rows
are inserted only for ids not stored yet, and quarantined lines are added
only if absent.  A run stopped at any point therefore resumes without
loading any file twice or skipping one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.ingest import MIN_ROWS, plan_trip_load, typed_lines
from martwright.sources import versions
from martwright.sources.schemas import RUN_LOG_SCHEMA, TRIP_SCHEMA
from martwright.sources.sinks import append_rows
from martwright.sources.tables import conform

REPORT_SCHEMA = (
    "source_file string, received_at timestamp_ntz, rows_read bigint, rows_rejected bigint, "
    "rows_duplicate bigint, rows_already_stored bigint, rows_inserted bigint, status string"
)
REJECTED_SCHEMA = "source_file string, line_number bigint, raw_trip_id string, reject_reason string"


@dataclass(frozen=True)
class LoadStore:
    """Locations of the four tables of a load store.

    ``base`` optionally names an existing trip table that the store extends
    without copying it: the stored trips are its rows plus the rows the
    loads append under ``trips``.
    """

    location: str
    base: str | None = None

    @property
    def trips(self) -> str:
        return f"{self.location}/trips"

    @property
    def rejected(self) -> str:
        return f"{self.location}/rejected_lines"

    @property
    def report(self) -> str:
        return f"{self.location}/load_report"

    @property
    def run_log(self) -> str:
        return f"{self.location}/run_log"


def _read_or_empty(spark: SparkSession, location: str, schema) -> DataFrame:
    if versions.exists(spark, location):
        return spark.read.schema(schema).parquet(location)
    return spark.createDataFrame([], schema)


def create_store(spark: SparkSession, store: LoadStore, initial: DataFrame | None = None) -> None:
    """Create the stored trip table from ``initial`` (or empty) unless it already exists."""
    if versions.exists(spark, store.trips):
        return
    rows = conform(initial, TRIP_SCHEMA) if initial is not None else spark.createDataFrame([], TRIP_SCHEMA)
    rows.write.mode("append").parquet(store.trips)


def stored_trips(spark: SparkSession, store: LoadStore) -> DataFrame:
    """The stored trip table: the base table, if any, plus every appended row."""
    appended = spark.read.schema(TRIP_SCHEMA).parquet(store.trips)
    if store.base is None:
        return appended
    return conform(spark.read.parquet(store.base), TRIP_SCHEMA).unionByName(appended)


def ingest_trip_files(
    spark: SparkSession,
    lines: DataFrame,
    store: LoadStore,
    run_id: str,
    created_at: datetime | None = None,
    min_rows: int = MIN_ROWS,
) -> LoadStore:
    """Load every not yet processed file of ``lines`` into ``store``.

    ``lines`` has the columns of a landed line (``source_file``,
    ``line_number``, ``received_at`` and the eight text fields).  Files are
    loaded as if one at a time in landing order; see
    ``martwright.operators.ingest``.  Each run-log entry gets the id
    ``<run_id>/<source_file>``.
    """
    created_at = created_at or datetime.now()
    create_store(spark, store)
    logged = _read_or_empty(spark, store.run_log, RUN_LOG_SCHEMA).select("source_file")
    # Every step below reads the lines, so they are read and parsed once.
    pending = typed_lines(lines.join(logged, "source_file", "left_anti")).persist()
    pending_files = pending.select("source_file").distinct()

    plan = plan_trip_load(pending, stored_trips(spark, store), min_rows)
    # The per-(file, trip) outcome feeds both the report and the inserted rows.
    outcome = plan.outcome.persist()

    # 1. The report is taken before any trip is written: once trips are appended
    #    the same plan would count them as already stored.
    reported = _read_or_empty(spark, store.report, REPORT_SCHEMA).join(pending_files, "source_file", "left_semi")
    new_report = plan.report.join(reported.select("source_file"), "source_file", "left_anti")
    append_rows(new_report.select(*[c.split()[0] for c in REPORT_SCHEMA.split(", ")]), store.report)

    # 2. New trip ids only; repeating this step after a stop inserts nothing twice.
    append_rows(plan.inserted, store.trips)
    outcome.unpersist()

    # 3. Quarantine, skipping lines already quarantined by an interrupted run.
    quarantined = _read_or_empty(spark, store.rejected, REJECTED_SCHEMA).select("source_file", "line_number")
    append_rows(plan.rejected.join(quarantined, ["source_file", "line_number"], "left_anti"), store.rejected)

    # 4. The run log marks the files as processed.
    report = spark.read.schema(REPORT_SCHEMA).parquet(store.report).join(pending_files, "source_file", "left_semi")
    clock = F.lit(created_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    entries = report.select(
        "source_file",
        F.concat(F.lit(f"{run_id}/"), F.col("source_file")).alias("run_id"),
        F.to_date("received_at").alias("run_date"),
        "status",
        clock.alias("created_at"),
    )
    append_rows(entries, store.run_log)
    pending.unpersist()
    return store


def read_store(spark: SparkSession, store: LoadStore) -> dict[str, DataFrame]:
    """The four tables of a load store."""
    return {
        "trips": stored_trips(spark, store),
        "rejected_lines": _read_or_empty(spark, store.rejected, REJECTED_SCHEMA),
        "load_report": _read_or_empty(spark, store.report, REPORT_SCHEMA),
        "run_log": _read_or_empty(spark, store.run_log, RUN_LOG_SCHEMA),
    }
