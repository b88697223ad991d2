"""Data-quality checks.  Each returns a DataFrame of violations: empty means pass."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


TRIP_AMOUNTS = ["fare_amount", "tip_amount", "total_amount"]


def any_negative(columns: list[str]) -> Column:
    """Whether any of ``columns`` is below zero (zero and NULL pass)."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in columns])


def check_non_negative(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Rows where any of ``columns`` is below zero, projected to ``keep``."""
    return df.where(any_negative(columns)).select(*keep)


def negative_trip_amounts(clean: DataFrame) -> DataFrame:
    """Clean trips with a negative fare, tip or total."""
    return check_non_negative(clean, TRIP_AMOUNTS, ["trip_id", *TRIP_AMOUNTS])


def negative_payments(fact: DataFrame) -> DataFrame:
    """Order fact rows whose payment is below zero."""
    return check_non_negative(fact, ["payment_value"], ["order_id", "payment_value"])


def check_freshness(
    df: DataFrame,
    column: str,
    as_of: datetime,
    warn_hours: float = 6,
    error_hours: float = 24,
) -> DataFrame:
    """Grade the age of the newest ``column`` value at ``as_of``: ``pass``, ``warn`` or ``error``.

    Age above ``error_hours`` is an error, above ``warn_hours`` a warning;
    a table with no value at all is an error.
    """
    newest = df.agg(F.max(column).alias("newest_loaded_at"))
    # A text literal keeps the clock zone-free whatever the session time zone is.
    clock = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    age = (clock - F.col("newest_loaded_at")).cast("long")
    return newest.select(
        "newest_loaded_at",
        age.alias("age_seconds"),
        F.when(F.col("newest_loaded_at").isNull(), "error")
        .when(age > F.lit(int(error_hours * 3600)), "error")
        .when(age > F.lit(int(warn_hours * 3600)), "warn")
        .otherwise("pass")
        .alias("status"),
    )


def check_row_count(df: DataFrame, min_rows: int = 100) -> DataFrame:
    """One row: the row count and whether it reaches ``min_rows``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("passes", F.col("row_count") >= min_rows)


def diff_expected(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Combinations of values that ``actual`` holds more or less often than ``expected``, with both counts.

    Compares the columns that ``expected`` has, NULL being equal to NULL. Both
    tables are counted in one aggregation, so rows that repeat very often are
    summed up before the only shuffle.
    """
    cols = expected.columns
    sides = [
        df.select(*cols, F.lit(mark).alias("_expected"), F.lit(1 - mark).alias("_actual")) for mark, df in ((1, expected), (0, actual))
    ]
    counts = sides[0].unionByName(sides[1]).groupBy(*cols).agg(
        F.sum("_expected").alias("expected_rows"), F.sum("_actual").alias("actual_rows")
    )
    issue = F.when(F.col("actual_rows") < F.col("expected_rows"), "missing").otherwise("unexpected")
    return counts.where("actual_rows != expected_rows").select(*cols, issue.alias("issue"), "expected_rows", "actual_rows")


def check_foreign_key(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose ``key`` is NULL or has no match in the dimension."""
    dim_key = dim_key or key
    keys = dim.select(F.col(dim_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return fact.join(keys, fact[key] == keys["_key"], "left_anti")


def column_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows where the column is NULL and all rows, from one scan per table."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
        )
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_rows"))
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(
            counts.select(F.lit(name).alias("table_name"), F.inline(entries), F.col("_total").alias("total_rows"))
        )
    return reduce(DataFrame.unionByName, parts)


def dimension_fanout_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product ids with more than one dimension row; each multiplies fact rows."""

    def fanout(dim: DataFrame, key: str, label: str) -> DataFrame:
        return (
            dim.groupBy(key)
            .agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1)
            .select(F.lit(label).alias("dimension"), F.col(key).alias("key_value"), "versions")
        )

    return fanout(customers, "customer_id", "customer").unionByName(fanout(products, "product_id", "product"))


def trip_fact_orphan_dates(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trip fact rows whose date key is NULL or absent from the date dimension."""
    keys = F.broadcast(dates.select(F.col("date_id").alias("_key")).distinct())
    return fact.join(keys, fact["date_id"] == keys["_key"], "left_anti").select("trip_id", "pickup_datetime", "date_id")


def order_fact_orphan_keys(fact: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per order fact row and dimension key that is NULL or has no match."""
    cols = ["order_id", "customer_id", "product_id", "date_id"]
    checks = [("customer", customers, "customer_id"), ("product", products, "product_id"), ("date", dates, "date_id")]
    parts = [
        check_foreign_key(fact, dim, key).select(*cols, F.lit(label).alias("missing_key"))
        for label, dim, key in checks
    ]
    return reduce(DataFrame.unionByName, parts)


def count_failures(df: DataFrame, tests: dict[str, Column]) -> DataFrame:
    """Rows (test_name, failures) of many row tests from one aggregate; a row fails where the test's condition holds."""
    counts = df.agg(*[F.count_if(condition).alias(f"_{i}") for i, condition in enumerate(tests.values())])
    entries = [F.struct(F.lit(name).alias("test_name"), F.col(f"_{i}").alias("failures")) for i, name in enumerate(tests)]
    return counts.select(F.inline(F.array(*entries)))


def count_key_failures(df: DataFrame, column: str, unique: str, not_null: str) -> DataFrame:
    """Rows (test_name, failures) of a key's two tests: values seen more than once, and rows without a value."""
    seen = df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    missing = F.col(column).isNull()
    totals = seen.agg(
        F.count_if(~missing & (F.col("_rows") > 1)).alias("_repeated"),
        F.coalesce(F.sum(F.when(missing, F.col("_rows"))), F.lit(0)).alias("_missing"),
    )
    entries = [
        F.struct(F.lit(name).alias("test_name"), F.col(count).alias("failures"))
        for name, count in ((unique, "_repeated"), (not_null, "_missing"))
    ]
    return totals.select(F.inline(F.array(*entries)))


def quality_summary(results: list[DataFrame]) -> DataFrame:
    """All results (test_name, failures) with ``pass`` or ``fail`` as their status."""
    report = reduce(DataFrame.unionByName, results).withColumn("failures", F.col("failures").cast("long"))
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
