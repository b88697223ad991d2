"""Intermediate tables of jobs with many steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` and read them back.

    Executors free the shuffle files behind the rows once the table is written,
    so a job needs disk for its largest step and not for the sum of its steps.
    """
    spark = rows.sparkSession
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)
