"""Readers that bind raw inputs to their declared schemas."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.sources.schemas import RAW_TABLES, TRIP_CSV_FIELDS


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type.

    Casts that are already satisfied are removed by the optimizer, so filters
    and column pruning still reach the Parquet scan.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source(
    spark: SparkSession, location: str, schema: StructType, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Scan a stored raw table (a path, or a catalog table name when ``fmt`` is ``table``).

    ``options`` go to Spark's reader as they are, for example a delimiter.
    """
    if fmt == "table":
        df = spark.read.table(location)
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(location)
    return conform(df, schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<data_dir>/<name>.parquet`` with its declared schema."""
    return read_source(spark, f"{data_dir.rstrip('/')}/{name}.parquet", RAW_TABLES[name])


def load_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a small header CSV lookup with an explicit schema (columns bound by name).

    Texts stay as they are in the file, line breaks included; an empty value is NULL.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, escape='"', multiLine=True)
    return conform(raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns]), schema)


def _headers(spark: SparkSession, path: "str | list[str]") -> list[tuple[str, list[str]]]:
    """The column names of every file under ``path``, from its first line that is not blank; one small row per file."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("_rid"), "value",
        F.col("_metadata.file_block_start").alias("_block"),
    )
    lines = lines.where((F.col("_block") == 0) & F.col("value").rlike(r"[^\x00-\x20]"))
    # Only numbers are aggregated, so no line is sorted to find the first one.
    firsts = lines.groupBy("file").agg(F.min("_rid").alias("_rid"))
    heads = lines.join(F.broadcast(firsts), ["file", "_rid"]).select("file", "value").collect()
    return [(row["file"], next(csv.reader([row["value"]]))) for row in heads]


def _places(header: list[str]) -> list[int]:
    """Where a file has each trip field; -1 for a field that its header lacks or names twice."""
    names = [name.lower() for name in header]
    return [header.index(f) if f in header and names.count(f) == 1 else -1 for f in TRIP_CSV_FIELDS]


def read_trip_csv(
    spark: SparkSession,
    path: "str | list[str]",
    received: DataFrame | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read landed trip CSV files as text lines with their file, line number and landing time.

    Columns are found by header name, in each file's own order, and every field
    stays text so that parsing decides what is malformed.  A header is one line.
    ``received`` is an optional
    manifest ``(source_file, received_at)`` keyed by Spark's file URI (``file:/...``,
    ``s3a://...``); without it the landing time is the
    file's modification time in UTC.

    All files are read by one scan, whatever their headers: values are read by
    position, and a small table says where each file has which field.

    Line numbers are computed without sorting a whole file in one task: each
    file split is counted, the counts are turned into per-split offsets, and
    a row's number is its split offset plus its position in the split.
    """
    headers = _headers(spark, path)
    width = max((len(names) for _, names in headers), default=1)
    places = spark.createDataFrame([(file, _places(names)) for file, names in headers], "source_file string, _places array<int>")
    columns = [f"_value{i}" for i in range(width)]
    raw = spark.read.schema(", ".join(f"{c} string" for c in columns)).csv(path, escape='"', multiLine=multiline)
    rows = raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.monotonically_increasing_id().alias("_rid"),
        F.array(*columns).alias("_values"),
    )
    splits = rows.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    by_file = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(by_file), F.lit(0)))
    # One row per file split and one per file, so both are broadcast. The header is line 0.
    lines = (
        rows.join(F.broadcast(splits), ["source_file", "_block"])
        .withColumn("line_number", F.col("_offset") + F.col("_rid") - F.col("_first"))
        .where("line_number > 0")
        .join(F.broadcast(places), "source_file")
    )
    if received is not None:
        lines = lines.join(received.select("source_file", "received_at"), "source_file", "left")
    else:
        # Epoch plus an exact interval: the file time as UTC wall clock, whatever the session zone.
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        seconds = (F.unix_micros(F.col("_mtime")) / F.lit(1000000)).cast("decimal(18,6)")
        lines = lines.withColumn("received_at", epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds))
    fields = [F.get("_values", F.col("_places")[i]).alias(f) for i, f in enumerate(TRIP_CSV_FIELDS)]
    return lines.select("source_file", "line_number", F.col("received_at").cast("timestamp_ntz"), *fields)
