"""Stored tables that a job updates by key, rewriting only the parts that change.

Rows lie in folders by a hash of their key. An update reads and rewrites the
buckets that hold changed keys and leaves all other files as they are. A small
list says which folder holds each bucket now. It is written last, so readers
see an update as a whole or not at all, and a job that stopped half-way just
runs again. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.sources import versions

_BUCKET = "key_bucket"


@dataclass(frozen=True)
class BucketedTable:
    """A table under ``location`` by ``key``. Use so many buckets that one is a few tasks' work."""

    location: str
    key: str
    buckets: int = 16

    def exists(self, spark: SparkSession) -> bool:
        return versions.current_version(spark, f"{self.location}/current") is not None

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, changes: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``changes``."""
        return sorted(row[0] for row in changes.select(self._bucket().alias(_BUCKET)).distinct().collect())

    def _folders(self, spark: SparkSession) -> tuple[dict[int, str], StructType]:
        current = versions.current_version(spark, f"{self.location}/current")
        if current is None:
            raise ValueError(f"no table at {self.location}")
        rows = spark.read.schema("bucket int, folder string, columns string").parquet(current).collect()
        return {r["bucket"]: r["folder"] for r in rows if r["folder"]}, StructType.fromDDL(rows[0]["columns"])

    def read(self, spark: SparkSession, only: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of some."""
        folders, schema = self._folders(spark)
        paths = [f"{folder}/{_BUCKET}={b}" for b, folder in folders.items() if only is None or b in set(only)]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, touched: list[int] | None = None) -> None:
        """Store ``rows`` as the new content of the ``touched`` buckets, or of the whole table."""
        spark = rows.sparkSession
        folder = versions.next_version(spark, f"{self.location}/rows")
        placed = rows.withColumn(_BUCKET, self._bucket()).hint("rebalance", _BUCKET)
        placed.write.partitionBy(_BUCKET).parquet(folder)
        written = {int(name.split("=")[1]): folder for name in versions.subfolders(spark, folder)}
        kept = {} if touched is None else {b: f for b, f in self._folders(spark)[0].items() if b not in set(touched)}
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        entries = [(b, f, columns) for b, f in sorted((kept | written).items())] or [(None, None, columns)]
        manifest = spark.createDataFrame(entries, "bucket int, folder string, columns string").coalesce(1)
        manifest.write.parquet(versions.next_version(spark, f"{self.location}/current"))

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the touched buckets by ``merge(their rows, changes)`` and return their numbers.

        ``merge`` must keep the keys it gets and may only add those of ``changes``.
        """
        touched = self.touched(changes)
        if touched:
            self.replace(merge(self.read(changes.sparkSession, touched), changes), touched)
        return touched
