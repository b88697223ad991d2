"""Numbered versions of a stored table, for tables that a job updates.

Plain Parquet folders cannot be rewritten while they are read, so an updated
table is written as the next numbered folder (``v00001``, ``v00002``, ...)
under its location.  A version counts once its ``_SUCCESS`` marker exists, so
a run that stops mid-write leaves the previous version current.  Nothing is
ever deleted: a new version always goes to a folder number not used before.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def exists(spark: SparkSession, location: str) -> bool:
    """Whether a completed Parquet write is stored at ``location``."""
    fs, path, jvm = _fs(spark, location)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")))


def _versions(spark: SparkSession, location: str, completed: bool = True) -> list[int]:
    fs, path, jvm = _fs(spark, location)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if not completed or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[1:]))
    return sorted(found)


def current_version(spark: SparkSession, location: str) -> str | None:
    """Folder of the newest completed version, or None when the table has none."""
    found = _versions(spark, location)
    return f"{location.rstrip('/')}/v{found[-1]:05d}" if found else None


def next_version(spark: SparkSession, location: str) -> str:
    """Folder for a new version: one past every version folder present, completed or not."""
    found = _versions(spark, location, completed=False)
    return f"{location.rstrip('/')}/v{(found[-1] + 1 if found else 1):05d}"


def current_versions(spark: SparkSession, location: str) -> list[str]:
    """The current version of every table stored in a folder of ``location``."""
    fs, path, _ = _fs(spark, location)
    tables = [s.getPath().toString() for s in fs.listStatus(path) if s.isDirectory()] if fs.exists(path) else []
    return [current for table in sorted(tables) if (current := current_version(spark, table))]


def subfolders(spark: SparkSession, location: str) -> list[str]:
    """Names of the folders in ``location``."""
    fs, path, _ = _fs(spark, location)
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())
