"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default number of salts a hot key is spread over.
SALT_BUCKETS = 16


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "left",
    buckets: int = SALT_BUCKETS,
    salt_columns: list[str] | None = None,
) -> DataFrame:
    """Equi-join ``left`` to ``right`` on column ``on`` with the left rows spread over ``buckets`` salts.

    A left row's salt is a hash of ``salt_columns`` (all its columns by
    default), so it is the same on every retry of a task; the rows of one
    key go to up to ``buckets`` join partitions instead of one.  Each right
    row is repeated once per salt, so every left row still meets every right
    row of its key and the result is the plain join.  Use it where the right
    side has few rows per key (a dimension).  Identical left rows share a
    salt, so choose ``salt_columns`` that tell rows apart.  ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if buckets <= 1:
        return left.join(right, on, how)
    cols = salt_columns or left.columns
    salted = left.withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int"))
    spread = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(spread, [on, "_salt"], how).drop("_salt")
