"""The trip history and the incremental trip fact, kept current by the correction stream.

Both are one stored table: every version of every trip, with a mark on those that
the incremental fact holds. The versions of the first run are written once. Trips
that were corrected since are kept apart, in buckets, with all their versions, and
take the place of the first ones; so a micro-batch never rewrites the trips that
nobody corrected. A trip's versions are worked out from those
stored and the new corrections together: one per day, the last of that day. So
the table is the same however the stream was cut into batches, and a batch that
is run again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.operators import history
from martwright.operators.trips import clean_trips
from martwright.sources.buckets import BucketedTable
from martwright.sources.schemas import TRIP_COLUMNS
from martwright.sources.versions import current_version, next_version


def _corrected(location: str) -> BucketedTable:
    return BucketedTable(f"{location.rstrip('/')}/corrected", "trip_id")


def _first(spark: SparkSession, location: str) -> DataFrame:
    folder = current_version(spark, f"{location.rstrip('/')}/first")
    if folder is None:
        raise ValueError(f"no history at {location}")
    return spark.read.parquet(folder)


def _versioned(spark: SparkSession, trips: DataFrame, corrections: DataFrame, location: str) -> DataFrame:
    first_load = spark.read.schema("newest timestamp_ntz").parquet(current_version(spark, f"{location}/first_load"))
    return history.mark_incremental(history.replay_snapshot_by_day(trips, corrections), first_load)


def start_history(trips: DataFrame, location: str) -> None:
    """Store the table as a first run over ``trips`` leaves it, unless it is there already."""
    spark = trips.sparkSession
    if not _corrected(location).exists(spark):
        newest = clean_trips(trips).agg(F.max("loaded_at").alias("newest"))
        newest.write.parquet(next_version(spark, f"{location}/first_load"))
        first = history.first_versions(trips)
        first.write.parquet(next_version(spark, f"{location}/first"))
        _corrected(location).replace(spark.createDataFrame([], first.schema))


def apply_corrections(batch: DataFrame, location: str) -> None:
    """Bring the table up to date with a batch of corrections."""
    spark = batch.sparkSession

    def merge(known: DataFrame, new: DataFrame) -> DataFrame:
        # Trips corrected for the first time bring their version of the first run along.
        added = history.small_keys(new.join(known, "trip_id", "left_anti"), "trip_id")
        known = known.unionByName(_first(spark, location).join(added, "trip_id", "left_semi"))
        stored = known.where("run_day is null").select(*TRIP_COLUMNS)
        corrected = known.where("run_day is not null").select(*TRIP_COLUMNS)
        return _versioned(spark, stored, corrected.unionByName(new.select(*TRIP_COLUMNS)), location)

    _corrected(location).update(batch, merge)


def _current(spark: SparkSession, location: str) -> DataFrame:
    first, corrected = _first(spark, location), _corrected(location).read(spark)
    unchanged = first.join(history.small_keys(corrected, "trip_id"), "trip_id", "left_anti")
    return corrected.unionByName(unchanged)


def run_corrections(
    correction_stream: DataFrame, location: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Apply a correction stream to the table under ``location`` as it arrives."""
    writer = correction_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: apply_corrections(batch, location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incremental_table(spark: SparkSession, location: str) -> DataFrame:
    """The incremental fact as of the last batch."""
    return clean_trips(_current(spark, location).where("in_fact")).select(*history.INCREMENTAL_COLUMNS)


def history_table(spark: SparkSession, location: str) -> DataFrame:
    """Every version of every trip as of the last batch."""
    return _current(spark, location).drop("in_fact")
