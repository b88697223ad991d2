"""Parsing, gating and first-write-wins planning of landed trip CSV lines.

The load is defined file by file (files in landing order, each gated on its
line count, the first parsable line of a trip within a file kept, trips
already stored skipped), but it is computed for any number of files at once:
a trip is inserted by the earliest passing file that has a parsable line for
it, unless it is already stored.  Every step is an aggregation with a
map-side partial step or a join on the trip key, so a large file or a trip
repeated many times does not end up whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions import duration_minutes
from martwright.functions.parsing import parse_amount, parse_bigint, parse_int, parse_timestamp
from martwright.operators.history import small_keys
from martwright.sources.schemas import TRIP_COLUMNS, TRIP_CSV_FIELDS

MIN_ROWS = 100

# The typed value of each CSV field, in the order failures are reported.
FIELD_PARSERS = {
    "trip_id": parse_bigint,
    "pickup_datetime": parse_timestamp,
    "dropoff_datetime": parse_timestamp,
    "passenger_count": parse_int,
    "trip_distance": parse_amount,
    "fare_amount": parse_amount,
    "tip_amount": parse_amount,
    "total_amount": parse_amount,
}

PARSED_COLUMNS = ["source_file", "line_number", *TRIP_COLUMNS]


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line with each field parsed (NULL when it does not parse) and ``reject_reason``.

    ``reject_reason`` names the first field, in CSV field order, that fails;
it is NULL for a fully parsed line.  A negative duration is not a failure.
    Lines typed before stay as they are, so a load can store them and parse once.
    """
    if "_p_trip_id" in lines.columns:
        return lines
    parsed = [FIELD_PARSERS[f](F.col(f)).alias(f"_p_{f}") for f in TRIP_CSV_FIELDS]
    reason = F.coalesce(*[F.when(F.col(f"_p_{f}").isNull(), F.lit(f)) for f in TRIP_CSV_FIELDS])
    out = lines.select("source_file", "line_number", "received_at", F.col("trip_id").alias("raw_trip_id"), *parsed)
    return out.withColumn("reject_reason", reason)


def parsed_trip_lines(lines: DataFrame) -> DataFrame:
    """Lines whose eight fields all parse, typed, with duration in minutes and the file's landing time."""
    t = typed_lines(lines).where(F.col("reject_reason").isNull())
    return t.select(
        "source_file",
        "line_number",
        *[F.col(f"_p_{f}").alias(f) for f in TRIP_CSV_FIELDS],
        duration_minutes("_p_pickup_datetime", "_p_dropoff_datetime").cast("int").alias("trip_duration_min"),
        F.col("received_at").alias("loaded_at"),
    ).select(*PARSED_COLUMNS)


def parse_trips(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Typed trips from text lines: the ten stored columns, fully parsed lines only.

    ``loaded_at`` (a datetime) stamps every row; without it a line takes its
    file's ``received_at``.
    """
    rows = raw if "received_at" in raw.columns else raw.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    for c in ("source_file", "line_number"):
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string" if c == "source_file" else "long"))
    if loaded_at is not None:
        rows = rows.withColumn("received_at", F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))
    return parsed_trip_lines(rows).select(*TRIP_COLUMNS)


def rejected_trip_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail parsing, with the raw trip id text and the first failing field."""
    return (
        typed_lines(lines)
        .where(F.col("reject_reason").isNotNull())
        .select("source_file", "line_number", "raw_trip_id", "reject_reason")
    )


def batch_row_gate(lines: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Per file: its landing time, all its lines (malformed included) and whether it reaches ``min_rows``."""
    return (
        lines.groupBy("source_file")
        .agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("row_count"))
        .withColumn("passes", F.col("row_count") >= min_rows)
    )


def reject_reasons_by_file(lines: DataFrame) -> DataFrame:
    """Rejected lines per file and reason, and their share of the file's lines."""
    totals = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("_lines"))
    reasons = rejected_trip_lines(lines).groupBy("source_file", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected_lines")
    )
    return reasons.join(totals, "source_file").select(
        "source_file",
        "reject_reason",
        "rejected_lines",
        (F.col("rejected_lines").cast("double") / F.col("_lines")).alias("share"),
    )


def conflicting_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Trip ids repeated within one file: lines, distinct value versions and the line the load keeps."""
    values = [c for c in TRIP_COLUMNS if c not in ("trip_id", "loaded_at")]
    return (
        parsed_trip_lines(lines)
        .groupBy("source_file", "trip_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(F.struct(*values)).alias("versions"),
            F.min("line_number").alias("first_line"),
        )
        .where(F.col("lines") > 1)
    )


@dataclass
class LoadPlan:
    """What loading a set of landed files into a stored trip table does.

    ``outcome`` has one row per (file, trip id) of the passing files: the
    first parsable line's values, how many lines repeat it and whether this
    file inserts the trip.  ``inserted`` (new trip rows), ``report`` (one row
    per file with its line counts and status) and ``rejected`` (lines that
    failed parsing, with their reason) derive from it and the lines.
    """

    outcome: DataFrame
    inserted: DataFrame
    report: DataFrame
    rejected: DataFrame


def stored_among(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """The ``trip_id`` values of ``candidates`` that the stored table already holds.

    The stored table is the large side: it is projected to its key and
    semi-joined against the candidates, which are broadcast unless there are
    millions of them, so the stored keys are scanned without shuffling them.
    """
    return stored.select("trip_id").join(small_keys(candidates, "trip_id"), "trip_id", "left_semi").distinct()


def plan_trip_load(lines: DataFrame, stored: DataFrame, min_rows: int = MIN_ROWS) -> LoadPlan:
    """Plan the load of ``lines`` (any number of files) into the ``stored`` trip table.

    The plan reads the lines several times: give it persisted ``typed_lines`` to parse them once.
    """
    gate = batch_row_gate(lines, min_rows)
    passing = gate.where("passes").select("source_file", F.col("received_at").alias("_received"))
    lines = typed_lines(lines)
    # One row per landed file is broadcast, so a file with a large share of the lines stays spread over the tasks.
    parsed = parsed_trip_lines(lines).join(F.broadcast(passing), "source_file")
    values = [c for c in PARSED_COLUMNS if c not in ("source_file", "trip_id")]
    # First parsable line of each (file, trip); _n counts its lines in the file.
    firsts = parsed.groupBy("source_file", "_received", "trip_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*values)).alias("_v")
    )
    # The earliest passing file wins a trip: landing time first, then file name. A trip has one row per file here.
    winner = F.min(F.struct("_received", "source_file")).over(Window.partitionBy("trip_id"))
    known = stored_among(stored, parsed_trip_lines(lines)).withColumn("_stored", F.lit(True))
    outcome = (
        firsts.withColumn("_w", winner)
        .join(known, "trip_id", "left")
        .select(
            "source_file",
            "trip_id",
            "_n",
            "_v",
            (F.col("_stored").isNull() & (F.col("_w.source_file") == F.col("source_file"))).alias("_inserted"),
        )
    )
    inserted = outcome.where("_inserted").select(
        "trip_id", *[F.col(f"_v.{c}").alias(c) for c in TRIP_COLUMNS if c != "trip_id"]
    )
    per_file = outcome.groupBy("source_file").agg(
        F.sum(F.col("_n") - 1).alias("_dup"),
        F.count_if("_inserted").alias("_ins"),
        F.count_if(~F.col("_inserted")).alias("_already"),
    )
    rejected = rejected_trip_lines(lines)
    rejects = rejected.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rej"))
    complete = F.col("passes")
    report = (
        gate.join(per_file, "source_file", "left")
        .join(rejects, "source_file", "left")
        .select(
            "source_file",
            "received_at",
            F.col("row_count").alias("rows_read"),
            *[
                F.when(complete, F.coalesce(F.col(src), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(name)
                for src, name in [
                    ("_rej", "rows_rejected"),
                    ("_dup", "rows_duplicate"),
                    ("_already", "rows_already_stored"),
                    ("_ins", "rows_inserted"),
                ]
            ],
            F.when(complete, "COMPLETE").otherwise("INSUFFICIENT_DATA").alias("status"),
        )
    )
    return LoadPlan(outcome=outcome, inserted=inserted, report=report, rejected=rejected)


def load_stats(report: DataFrame) -> DataFrame:
    """Totals of a load report: lines read, rejected, repeated, already stored and inserted."""
    counts = ["rows_read", "rows_rejected", "rows_duplicate", "rows_already_stored", "rows_inserted"]
    return report.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "COMPLETE").alias("files_loaded"),
        *[F.sum(c).cast("long").alias(c) for c in counts],
    )


def load_trip_lines(lines: DataFrame, stored: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """The stored trip table after loading ``lines``: every stored row plus the inserted trips."""
    return stored.select(*TRIP_COLUMNS).unionByName(plan_trip_load(lines, stored, min_rows).inserted)
