"""The landed-file load as a stream of files.

Files are read with a file source limited to a few files per micro-batch;
a file is never split across micro-batches.  Each micro-batch runs the same
load as the batch job, which skips files already in the run log, so a
micro-batch replayed after a restart loads nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.trip_load import LoadStore, ingest_trip_files
from martwright.sources.schemas import TRIP_LINE_SCHEMA
from martwright.sources.tables import read_trip_csv


def read_landed_lines(spark: SparkSession, folder: str, files_per_batch: int = 1, fmt: str = "parquet") -> DataFrame:
    """Stream landed line files (with the landed-line columns) from ``folder`` and its subfolders, oldest first."""
    return (
        spark.readStream.format(fmt)
        .schema(TRIP_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def run_trip_ingest(
    spark: SparkSession,
    line_stream: DataFrame,
    store: LoadStore,
    checkpoint: str,
    run_id: str,
    min_rows: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Load every landed file of ``line_stream`` into ``store`` as it arrives."""

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_trip_files(spark, batch, store, f"{run_id}-{batch_id}", min_rows=min_rows)

    writer = line_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Columns of Spark's binaryFile source; only path and time are selected, so contents are never read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def run_csv_ingest(
    spark: SparkSession,
    landing: str,
    store: LoadStore,
    checkpoint: str,
    run_id: str,
    received: DataFrame | None = None,
    files_per_batch: int = 1,
    min_rows: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Load trip CSV files as they land in ``landing``.

    New files are discovered with a ``binaryFile`` stream that reads only
    file names and times, never contents.  Each micro-batch reads its files
    (at most ``files_per_batch``, so the list handed to the reader is
    bounded) with ``read_trip_csv``, which binds columns by header name, and
    loads them like the batch job.  ``received`` is an optional manifest
    ``(source_file, received_at)``; without it a file's landing time is its
    modification time.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.select("path").distinct().collect()]
        if paths:
            lines = read_trip_csv(spark, paths, received=received)
            ingest_trip_files(spark, lines, store, f"{run_id}-{batch_id}", min_rows=min_rows)

    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
        .select("path", "modificationTime")
    )
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
