"""Incremental facts and type-2 change history kept as pure table transitions.

Plain Parquet tables cannot be updated in place, so every operator maps
``(current table, new source) -> next table`` and the caller writes the
result to a new location.  On a catalog with row-level updates the same
change sets can be passed to ``DataFrame.mergeInto``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions import calendar_day, scd_id
from martwright.operators.trips import clean_trips, is_valid_trip
from martwright.sources.schemas import TRIP_COLUMNS

INCREMENTAL_COLUMNS = ["trip_id", "pickup_datetime", "trip_distance", "fare_amount", "tip_percentage", "loaded_at"]
HISTORY_COLUMNS = ["scd_id", *TRIP_COLUMNS, "updated_at", "valid_from", "valid_to"]


def newer_rows(source: DataFrame, target: DataFrame | None, column: str = "loaded_at") -> DataFrame:
    """Source rows strictly newer than the target's greatest ``column``.

    With no target, or one without a non-NULL value, every row is kept (a
    first run).  The target's maximum is a one-row aggregate joined to every
    source row, so it is broadcast with a size bound of one row.
    """
    if target is None:
        return source
    newest = target.agg(F.max(column).alias("_newest"))
    return (
        source.crossJoin(F.broadcast(newest))
        .where(F.col("_newest").isNull() | (F.col(column) > F.col("_newest")))
        .drop("_newest")
    )


def upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key has a change and add the remaining changes."""
    kept = target.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.select(*target.columns))


def small_keys(rows: DataFrame, key: str, most: int = 5_000_000) -> DataFrame:
    """The different keys of stored ``rows``, marked for broadcast unless there are more than ``most``.

    A large table joined with them is then not shuffled.  ``most`` keys take
    about 100 MB of a task's memory.
    """
    keys = rows.select(key).distinct()
    return F.broadcast(keys) if keys.count() <= most else keys


def newest_version(df: DataFrame, key: str = "trip_id", order: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` (rows tied on it must be identical).

    A ``max`` over a struct led by ``order`` is a plain aggregation with a
    map-side partial step, so a key with very many versions is reduced in
    every task before the shuffle instead of being sorted in one.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = df.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in [order, *others]]).select(*df.columns)


def winning_corrections(trips: DataFrame, corrections: DataFrame, key: str = "trip_id") -> DataFrame:
    """Each trip's newest correction, kept when the store lacks the trip or holds an older row.

    A stored row without a load time is never replaced.  The stored table is
    only projected to (key, load time) and semi-joined with the corrected
    keys, so adaptive execution can broadcast the small correction side and
    the stored table is scanned without being shuffled.
    """
    newest = newest_version(corrections, key)
    stored = trips.select(key, F.col("loaded_at").alias("_stored_at"), F.lit(True).alias("_known")).join(
        newest.select(key), key, "left_semi"
    )
    return (
        newest.join(stored, key, "left")
        .where(F.col("_known").isNull() | (F.col("loaded_at") > F.col("_stored_at")))
        .select(*TRIP_COLUMNS)
    )


def corrected_source(trips: DataFrame, corrections: DataFrame, key: str = "trip_id") -> DataFrame:
    """Stored trips with outside corrections applied: the next source of incremental runs.

    A stored trip is replaced by its newest correction when that correction
    was loaded later than the stored row; a trip absent from the store takes
    its newest correction.  Other trips stay as stored.
    """
    return upsert(trips.select(*TRIP_COLUMNS), winning_corrections(trips, corrections, key), key)


def replaced(trips: DataFrame, winning: DataFrame, key: str = "trip_id") -> DataFrame:
    """What ``corrected_source`` returns, from stored ``winning_corrections``; the trips are not shuffled."""
    kept = trips.select(*TRIP_COLUMNS).join(small_keys(winning, key), key, "left_anti")
    return kept.unionByName(winning.select(*TRIP_COLUMNS))


def incremental_trips(trips: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """The incremental trip fact after one run over ``trips``.

    First run (no or empty target): every clean trip.  Later runs: clean
    source rows loaded after the table's newest load replace rows of the same
    trip or are added.  A new trip loaded at or before that point is missed
    and a trip corrected into an invalid one keeps its old row, as an
    incremental schedule would do.
    """
    rows = clean_trips(trips).select(*INCREMENTAL_COLUMNS)
    if target is None:
        return rows
    return upsert(target.select(*INCREMENTAL_COLUMNS), newer_rows(rows, target), "trip_id")


def _open_version(rows: DataFrame) -> DataFrame:
    return rows.select(
        scd_id("trip_id", "loaded_at").alias("scd_id"),
        *TRIP_COLUMNS,
        F.col("loaded_at").alias("updated_at"),
        F.col("loaded_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def snapshot_changes(source: DataFrame, history: DataFrame, key: str = "trip_id") -> DataFrame:
    """The source rows that open a new version: loaded after their key's open version, or of a key not seen yet."""
    # Every key of the history has exactly one open version, so the open versions also tell which keys are known.
    open_now = history.where(F.col("valid_to").isNull()).select(
        key, F.col("updated_at").alias("_open_at"), F.lit(True).alias("_seen")
    )
    newer = F.col("_seen").isNull() | (F.col("loaded_at") > F.col("_open_at"))
    return source.join(open_now, key, "left").where(newer).select(*TRIP_COLUMNS)


def snapshot_history(source: DataFrame, history: DataFrame | None = None, key: str = "trip_id") -> DataFrame:
    """Type-2 history of ``source`` by ``key``, versioned by ``loaded_at``.

    The first run opens one version per row.  Later, a source row loaded
    after its key's open version closes it at the new time and opens a new
    version; a key not yet in the history opens one; equal, older or NULL
    load times change nothing and keys missing from the source stay open.
    """
    if history is None:
        return _open_version(source)
    opened = snapshot_changes(source, history, key)
    closing = opened.where(F.col("loaded_at").isNotNull()).select(key, F.col("loaded_at").alias("_close_at"))
    closed = history.join(closing, key, "left").select(
        *[
            F.when(F.col("valid_to").isNull() & F.col("_close_at").isNotNull(), F.col("_close_at"))
            .otherwise(F.col("valid_to"))
            .alias("valid_to")
            if c == "valid_to"
            else F.col(c)
            for c in HISTORY_COLUMNS
        ]
    )
    return closed.unionByName(_open_version(opened))


def _effective_corrections(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Per trip, the corrections a daily run would see as new, with the day of that run.

    For day D the daily source takes a trip's newest correction loaded on or
    before D.  That changes only on days with a correction newer than every
    earlier one and, for stored trips, newer than the stored row (a stored
    row without a load time is never replaced).  Corrections are reduced to
    one row per (trip, day) first, so the window below sees at most one row
    per calendar day of a trip.
    """
    others = [c for c in TRIP_COLUMNS if c not in ("trip_id", "loaded_at")]
    day_best = (
        corrections.withColumn("_day", calendar_day("loaded_at"))
        .groupBy("trip_id", "_day")
        .agg(F.max(F.struct("loaded_at", *others)).alias("_b"))
        .select("trip_id", "_day", *[F.col(f"_b.{c}").alias(c) for c in ["loaded_at", *others]])
    )
    # Only the corrected trips' stored rows matter: the semi-join lets the small side be broadcast.
    stored = trips.select("trip_id", F.col("loaded_at").alias("_stored_at"), F.lit(True).alias("_stored")).join(
        day_best.select("trip_id"), "trip_id", "left_semi"
    )
    earlier = Window.partitionBy("trip_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    ranked = day_best.join(stored, "trip_id", "left").withColumn("_prev_best", F.max("loaded_at").over(earlier))
    beats_store = F.col("_stored").isNull() | (F.col("loaded_at") > F.col("_stored_at"))
    beats_earlier = F.col("_prev_best").isNull() | (F.col("loaded_at") > F.col("_prev_best"))
    return ranked.where(beats_store & beats_earlier).select("_day", *TRIP_COLUMNS)


def replay_snapshot_by_day(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """The history a daily snapshot schedule builds: run 1 on ``trips``, then one run per correction day.

    All runs' new versions are derived at once; ``run_day`` tells which day's
    run opened each version (NULL for the first run).  A version closes when
    the next version of its trip opens, so ``valid_to`` is the next version's
    load time.  The result equals running ``snapshot_history`` once per day
    without rereading the whole history on every day.
    """
    first = trips.select(F.lit(None).cast("date").alias("run_day"), *TRIP_COLUMNS)
    later = _effective_corrections(trips, corrections).select(F.col("_day").alias("run_day"), *TRIP_COLUMNS)
    versions = first.unionByName(later)
    following = Window.partitionBy("trip_id").orderBy(F.col("run_day").asc_nulls_first())
    return versions.select(
        "run_day",
        scd_id("trip_id", "loaded_at").alias("scd_id"),
        *TRIP_COLUMNS,
        F.col("loaded_at").alias("updated_at"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(following).alias("valid_to"),
    )


CHANGE_FIELDS = [c for c in TRIP_COLUMNS if c not in ("trip_id", "loaded_at")]


def trip_field_changes(versions: DataFrame) -> DataFrame:
    """One row per field that a version of ``replay_snapshot_by_day`` changed in the version it replaced.

    Values are text: times with six fraction digits, amounts with their two
    decimals.  NULL equals only NULL.  The window has the partitioning and order
    of the replay's own, so nothing is shuffled again.
    """
    fields = F.struct(*CHANGE_FIELDS)
    order = Window.partitionBy("trip_id").orderBy(F.col("run_day").asc_nulls_first())
    pairs = versions.select(
        "trip_id", F.col("valid_from").alias("changed_at"), fields.alias("_new"), F.lag(fields).over(order).alias("_old")
    ).where(F.col("_old").isNotNull())

    def text(side: str, name: str) -> F.Column:
        value = F.col(f"{side}.{name}").cast("string")
        if not name.endswith("_datetime"):
            return value
        return F.rpad(F.when(F.contains(value, F.lit(".")), value).otherwise(F.concat(value, F.lit("."))), 26, "0")

    changes = [
        F.struct(F.lit(name).alias("field"), text("_old", name).alias("old_value"), text("_new", name).alias("new_value"))
        for name in CHANGE_FIELDS
    ]
    return pairs.select("trip_id", "changed_at", F.inline(F.array(*changes))).where(
        ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )


def replay_incremental_by_day(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """The incremental trip fact a daily schedule builds: first run, then one run per correction day.

    A day's run upserts the clean versions that became current that day and
    were loaded after the table's newest load before the run.  That newest
    load only rises through such changes, so before day D it is the greatest
    of the first run's newest load and each earlier day's newest clean
    version: a running maximum over one row per day instead of one table
    rewrite per day.  ``run_day`` marks the run that wrote each row (NULL for
    the first run).
    """
    first = clean_trips(trips).select(*INCREMENTAL_COLUMNS)
    start = first.agg(F.max("loaded_at").alias("_m0"))
    effective = clean_trips(_effective_corrections(trips, corrections), keep=["_day"])
    day_max = effective.groupBy("_day").agg(F.max("loaded_at").alias("_day_max"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    # One row per correction day, so the unpartitioned window and the broadcast are bounded by the calendar.
    marks = day_max.crossJoin(F.broadcast(start)).select(
        "_day", F.greatest(F.col("_m0"), F.max("_day_max").over(before)).alias("_mark")
    )
    changes = effective.join(F.broadcast(marks), "_day").where(
        F.col("_mark").isNull() | (F.col("loaded_at") > F.col("_mark"))
    )
    last = newest_version(changes.select(F.col("_day").alias("run_day"), *INCREMENTAL_COLUMNS), "trip_id", "run_day")
    return upsert(first.withColumn("run_day", F.lit(None).cast("date")), last, "trip_id")


def mark_incremental(versions: DataFrame, first_load: DataFrame) -> DataFrame:
    """Add ``in_fact``: whether the incremental fact of a daily schedule holds this version of ``replay_snapshot_by_day``.

    A later day's versions are always newer than those of the days before, so a
    run only misses versions that are not newer than the first run's newest row:
    ``first_load`` (newest, one row). Of the valid versions left, the last one counts.
    The window has the partitioning of the replay's own, so nothing is shuffled again.
    """
    seen = F.col("run_day").isNull() | F.col("newest").isNull() | (F.col("loaded_at") > F.col("newest"))
    counts = F.coalesce(is_valid_trip() & seen, F.lit(False))
    place = F.struct(F.col("run_day").isNotNull(), F.coalesce("run_day", F.lit("1970-01-01").cast("date")))
    last = F.max(F.when(counts, place)).over(Window.partitionBy("trip_id"))
    marked = versions.crossJoin(F.broadcast(first_load)).withColumn("in_fact", counts & (place == last))
    return marked.select(*versions.columns, F.coalesce("in_fact", F.lit(False)).alias("in_fact"))


def first_versions(trips: DataFrame) -> DataFrame:
    """The marked versions that a first run over ``trips`` opens, as ``replay_snapshot_by_day`` has them without corrections.

    A trip stored once has one open version, so only ids are shuffled, to find those stored several times.
    """
    repeated = trips.groupBy("trip_id").count().where("count > 1").select("trip_id").persist()
    several = None
    if not repeated.isEmpty():
        ids = small_keys(repeated, "trip_id")
        several = replay_snapshot_by_day(trips.join(ids, "trip_id", "left_semi"), trips.limit(0))
        several = mark_incremental(several, trips.limit(0).agg(F.max("loaded_at").alias("newest")))
        trips = trips.join(ids, "trip_id", "left_anti")
    once = _open_version(trips).select(F.lit(None).cast("date").alias("run_day"), *HISTORY_COLUMNS)
    once = once.withColumn("in_fact", F.coalesce(is_valid_trip(), F.lit(False)))
    return once if several is None else once.unionByName(several)


def full_refresh_gap(incremental: DataFrame, refreshed: DataFrame, key: str = "trip_id") -> DataFrame:
    """Keys where an incremental table differs from a full refresh: ``missing``, ``extra`` or ``stale``."""
    cols = [c for c in refreshed.columns if c != key]
    inc = incremental.select(key, F.struct(*cols).alias("_i"))
    ref = refreshed.select(key, F.struct(*cols).alias("_r"))
    both = inc.join(ref, key, "full_outer")
    issue = (
        F.when(F.col("_i").isNull(), "missing")
        .when(F.col("_r").isNull(), "extra")
        .when(~F.col("_i").eqNullSafe(F.col("_r")), "stale")
    )
    return both.select(key, issue.alias("issue")).where(F.col("issue").isNotNull())


def insert_new(target: DataFrame, batch: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """Rows of ``batch`` to append to ``target``: the first row per key by ``order_by``, for keys not stored yet.

    Stored rows are never changed.  The first row per key is a ``min`` over a
    struct led by the ordering columns, so a key repeated very often is
    reduced map-side; the stored keys are semi-joined against the batch's
    keys so the small side can be broadcast.
    """
    others = [c for c in batch.columns if c != key and c not in order_by]
    firsts = batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*order_by, *others)).alias("_first"))
    stored = target.select(key).join(firsts.select(key), key, "left_semi")
    fresh = firsts.join(stored, key, "left_anti")
    return fresh.select(key, *[F.col(f"_first.{c}").alias(c) for c in [*order_by, *others]]).select(*batch.columns)
