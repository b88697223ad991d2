"""Writers: full-refresh tables, temporary views and append-only logs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.sources import versions
from martwright.sources.schemas import RUN_LOG_SCHEMA


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def publish_table(df: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Full refresh of ``target`` (a path or a catalog table); returns the published rows read back.

    A path target gets a new numbered version (see ``versions``) that becomes
    current once complete, so readers never see a half-written table and no
    earlier files are removed.  A catalog table is replaced by the catalog.
    """
    spark = df.sparkSession
    if _is_path(target):
        location = versions.next_version(spark, target)
        df.write.mode("errorifexists").format(fmt).save(location)
        return spark.read.format(fmt).load(location)
    df.write.mode("overwrite").format(fmt).saveAsTable(target)
    return spark.read.table(target)


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """The current contents of a table published with ``publish_table``."""
    if _is_path(target):
        current = versions.current_version(spark, target)
        if current is None:
            raise FileNotFoundError(f"nothing published at {target}")
        return spark.read.format(fmt).load(current)
    return spark.read.table(target)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def append_rows(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Append rows to ``target``, creating it on first use."""
    writer = df.write.mode("append").format(fmt)
    if _is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)


def append_run_log(
    spark: SparkSession,
    target: str,
    run_id: str,
    run_date: date,
    status: str,
    created_at: datetime,
    source_file: str | None = None,
) -> None:
    """Append one run-log entry to ``target``, creating the log on first use."""
    row = [(source_file, run_id, run_date, status, created_at)]
    append_rows(spark.createDataFrame(row, RUN_LOG_SCHEMA), target)
