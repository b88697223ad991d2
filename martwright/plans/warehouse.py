"""Every job of the library run over a warehouse folder of raw tables.

A warehouse folder holds the raw inputs as ``<name>.parquet``: ``taxi_trips``,
``trip_corrections``, ``trip_csv``, ``order_items`` and ``taxi_zones``.  Each
function here takes ``(spark, data_dir)``, reads what it needs with the
declared schemas and returns the job's result as a DataFrame.  Jobs that
store tables write them to a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import approx, dimensions, facts, history, ingest, orders, quality, trip_marts, trips
from martwright.plans import late_delivery, nightly
from martwright.plans import order_marts as order_mart_job
from martwright.plans import quality_report as quality_job
from martwright.plans import trip_load
from martwright.plans import trip_marts as trip_mart_job
from martwright.sources.buckets import BucketedTable
from martwright.sources.sinks import publish_table, publish_view
from martwright.sources.tables import read_table
from martwright.sources.workspace import fresh_location

# Clock used by the freshness check of the stored trip table.
FRESHNESS_AS_OF = datetime(2024, 4, 11, 0, 0, 0)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.clean_trips(_trips(spark, data_dir))


def _corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_corrections")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_csv")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_items")


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.delivered_orders(_orders(spark, data_dir))


def _order_star(spark: SparkSession, data_dir: str):
    d = _delivered(spark, data_dir)
    c, p, t = dimensions.customer_dim(d), dimensions.product_dim(d), dimensions.order_date_dim(d)
    return d, c, p, t, facts.order_fact(d, c, p, t)


def _run2_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.corrected_source(_trips(spark, data_dir), _corrections(spark, data_dir))


def _table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a fully refreshed table in a fresh folder and return it read back."""
    return publish_table(df, fresh_location(spark, name))


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(df["pickup_date"].desc_nulls_first())


def _by_run_day(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` with one partition per run day (the first run under NULL) and return it read back."""
    location = fresh_location(spark, name)
    df.write.partitionBy("run_day").parquet(location)
    return spark.read.parquet(location)


# Trip staging and marts


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(_clean(spark, data_dir), "clean_trips")


def strict_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(trips.strict_trips(_trips(spark, data_dir)), "strict_trips")


def trips_with_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(trips.trips_with_hours(_trips(spark, data_dir)), "trips_with_hours")


def long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.long_trips(_clean(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _newest_first(_table(spark, trip_marts.daily_revenue(_clean(spark, data_dir)), "daily_revenue"))


def long_trip_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = trip_marts.long_trip_revenue(trips.long_trips(_clean(spark, data_dir)))
    return _newest_first(_table(spark, mart, "long_trip_revenue"))


def monthly_trip_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_marts.monthly_trip_revenue(_clean(spark, data_dir))


def long_trip_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_marts.long_trip_share_by_day(_clean(spark, data_dir))


def weekend_vs_weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_marts.weekend_vs_weekday_revenue(_clean(spark, data_dir))


def weekday_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_marts.weekday_trip_profile(_clean(spark, data_dir))


def tip_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_marts.tip_by_passenger_count(_clean(spark, data_dir))


def hourly_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_marts.hourly_trip_profile(_clean(spark, data_dir))


def refund_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_marts.refund_trips_by_day(_trips(spark, data_dir))


def load_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_marts.load_lag_profile(_trips(spark, data_dir))


def stored_duration_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_marts.stored_duration_mismatch(_trips(spark, data_dir))


def trip_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, dimensions.trip_date_dim(_clean(spark, data_dir)), "trip_date_dim")


def trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    return _table(spark, facts.trip_fact(clean, dimensions.trip_date_dim(clean)), "trip_fact")


def location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, dimensions.location_dim(read_table(spark, data_dir, "taxi_zones")), "location_dim")


# Order star schema and questions


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_view(_delivered(spark, data_dir), "delivered_orders")


def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, dimensions.customer_dim(_delivered(spark, data_dir)), "customer_dim")


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, dimensions.product_dim(_delivered(spark, data_dir)), "product_dim")


def order_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, dimensions.order_date_dim(_delivered(spark, data_dir)), "order_date_dim")


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, _order_star(spark, data_dir)[-1], "order_fact")


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.revenue_by_category(_delivered(spark, data_dir))


def performance_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.performance_by_location(_delivered(spark, data_dir))


def revenue_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.revenue_trend_daily(_delivered(spark, data_dir))


def revenue_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.revenue_trend_monthly(_delivered(spark, data_dir))


def late_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.late_delivery_rate(_delivered(spark, data_dir))


def late_delivery_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.late_delivery_rate_by_state(_delivered(spark, data_dir))


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.payment_type_mix(_delivered(spark, data_dir))


def review_by_late_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.review_by_late_flag(_delivered(spark, data_dir))


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.category_monthly_revenue(_delivered(spark, data_dir))


def top_categories_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.top_categories_per_state(_delivered(spark, data_dir))


def customer_order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.customer_order_frequency(_delivered(spark, data_dir))


def order_payment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_payment_mismatch(_delivered(spark, data_dir))


def delivered_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.delivered_spelling_variants(_orders(spark, data_dir))


# Data checks


def negative_trip_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_trip_amounts(_clean(spark, data_dir))


def negative_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_payments(_order_star(spark, data_dir)[-1])


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(_order_star(spark, data_dir)[-1], "order_id")


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_null_counts({"taxi_trips": _trips(spark, data_dir), "order_items": _orders(spark, data_dir)})


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_freshness(_trips(spark, data_dir), "loaded_at", FRESHNESS_AS_OF)


def trip_fact_orphan_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    dates = dimensions.trip_date_dim(clean)
    return quality.trip_fact_orphan_dates(facts.trip_fact(clean, dates), dates)


def order_fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    _, c, p, t, fact = _order_star(spark, data_dir)
    return quality.order_fact_orphan_keys(fact, c, p, t)


def dimension_fanout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _delivered(spark, data_dir)
    return quality.dimension_fanout_keys(dimensions.customer_dim(d), dimensions.product_dim(d))


def order_fact_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the published order fact and the delivered item rows differ: what ambiguous dimension keys add."""
    delivered, *_, fact = _order_star(spark, data_dir)
    columns = [c for c in facts.ORDER_FACT_COLUMNS if c != "date_id"]
    return quality.diff_expected(_table(spark, fact, "order_fact"), delivered.select(*columns))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_marts.trips_in_progress(_clean(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.customer_retention(_delivered(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.products_bought_together(_delivered(spark, data_dir))


def order_level_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_mart_job.publish_order_level_fact(_orders(spark, data_dir), fresh_location(spark, "order_level_fact"))


# Approximate answers


def approx_distinct_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_state(_delivered(spark, data_dir))


def approx_distinct_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_orders_by_month(_delivered(spark, data_dir))


def approx_fare_quantiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_fare_quantiles_by_day(_clean(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(_orders(spark, data_dir))


# Incremental facts and history


def newer_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.newer_rows(_corrections(spark, data_dir), _trips(spark, data_dir), "loaded_at")


def incremental_trips_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    location = fresh_location(spark, "incremental_trips")
    return trip_mart_job.update_incremental(spark, _trips(spark, data_dir), location)


def incremental_trips_second_run(spark: SparkSession, data_dir: str) -> DataFrame:
    location = fresh_location(spark, "incremental_trips")
    trip_mart_job.update_incremental(spark, _trips(spark, data_dir), location)
    return trip_mart_job.update_incremental(spark, _run2_source(spark, data_dir), location)


def incremental_full_refresh_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    source = _run2_source(spark, data_dir)
    refreshed = history.incremental_trips(source)
    incremental = history.incremental_trips(source, history.incremental_trips(_trips(spark, data_dir)))
    return history.full_refresh_gap(incremental, refreshed)


def incremental_replay_by_correction_day(spark: SparkSession, data_dir: str) -> DataFrame:
    replayed = history.replay_incremental_by_day(_trips(spark, data_dir), _corrections(spark, data_dir))
    return _by_run_day(spark, replayed, "incremental_replay").select(*history.INCREMENTAL_COLUMNS)


def trip_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = BucketedTable(fresh_location(spark, "trip_history"), "trip_id")
    trip_mart_job.update_history(_trips(spark, data_dir), stored)
    trip_mart_job.update_history(history.newest_version(_corrections(spark, data_dir)), stored)
    return stored.read(spark).select(*history.HISTORY_COLUMNS)


def snapshot_replay_by_correction_day(spark: SparkSession, data_dir: str) -> DataFrame:
    replayed = history.replay_snapshot_by_day(_trips(spark, data_dir), _corrections(spark, data_dir))
    return _by_run_day(spark, replayed, "snapshot_replay").select(*history.HISTORY_COLUMNS)


def trip_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    versions_ = history.replay_snapshot_by_day(_trips(spark, data_dir), _corrections(spark, data_dir))
    return history.trip_field_changes(versions_)


def corrected_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    before = trip_marts.daily_revenue(_clean(spark, data_dir))
    after = trip_marts.daily_revenue(trips.clean_trips(_run2_source(spark, data_dir)))
    return trip_marts.revenue_change(before, after)


# Landed file load


def parsed_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parsed_trip_lines(_lines(spark, data_dir))


def rejected_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rejected_trip_lines(_lines(spark, data_dir))


def batch_row_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.batch_row_gate(_lines(spark, data_dir))


def reject_reasons_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.reject_reasons_by_file(_lines(spark, data_dir))


def conflicting_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.conflicting_duplicate_lines(_lines(spark, data_dir))


def _load(spark: SparkSession, data_dir: str) -> trip_load.LoadStore:
    base = f"{data_dir.rstrip('/')}/taxi_trips.parquet"
    store = trip_load.LoadStore(fresh_location(spark, "trip_load"), base=base)
    return trip_load.ingest_trip_files(spark, _lines(spark, data_dir), store, run_id="load")


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_load.read_store(spark, _load(spark, data_dir))["trips"]


def trip_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_load.read_store(spark, _load(spark, data_dir))["load_report"]


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_load.read_store(spark, _load(spark, data_dir))["run_log"]


# Published marts


def upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = history.newest_version(_corrections(spark, data_dir))
    merged = history.upsert(_trips(spark, data_dir), changes, "trip_id")
    return publish_table(merged, fresh_location(spark, "upsert_trips"))


def refresh_trip_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = read_table(spark, data_dir, "taxi_zones")
    return trip_mart_job.refresh_trip_marts(spark, _trips(spark, data_dir), zones, fresh_location(spark, "trip_marts"))


def refresh_order_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_mart_job.refresh_order_marts(spark, _orders(spark, data_dir), fresh_location(spark, "order_marts"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = quality_job.quality_report(_trips(spark, data_dir), _orders(spark, data_dir))
    return publish_table(report, fresh_location(spark, "quality_report"))


# Learning


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_delivery.train_late_delivery_model(_delivered(spark, data_dir))[1]


# The daily schedule


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly.nightly_run(
        spark,
        _lines(spark, data_dir),
        f"{data_dir.rstrip('/')}/taxi_trips.parquet",
        _corrections(spark, data_dir),
        _orders(spark, data_dir),
        read_table(spark, data_dir, "taxi_zones"),
        fresh_location(spark, "nightly"),
        run_id="nightly",
        as_of=FRESHNESS_AS_OF,
    )
