"""Rebuild of the order star schema from the wide order-item table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import dimensions, facts, orders, quality
from martwright.sources.sinks import publish_table, publish_view

REPORT_SCHEMA = "object_name string, kind string, row_count bigint"


DIMENSIONS = ("customer_dim", "product_dim", "order_date_dim")


def _without_fact(order_rows: DataFrame) -> dict[str, DataFrame]:
    delivered = orders.delivered_orders(order_rows)
    return {"delivered_orders": delivered} | {name: getattr(dimensions, name)(delivered) for name in DIMENSIONS}


def build_order_marts(order_rows: DataFrame) -> dict[str, DataFrame]:
    """The delivered-order view, three dimensions and the fact; planning the fact stores its ambiguous keys."""
    models = _without_fact(order_rows)
    return models | {"order_fact": facts.order_fact(*models.values())}


def refresh_order_marts(spark: SparkSession, order_rows: DataFrame, location: str) -> DataFrame:
    """Publish the order marts under ``location`` and report each object with its row count.

    The fact is built from the stored dimensions, so the published star is
    consistent even if the source changes while the job runs.
    """
    models = _without_fact(order_rows)
    rows = []
    delivered = publish_view(models["delivered_orders"], "delivered_orders")
    rows.append(("delivered_orders", "view", delivered.count()))
    stored = {}
    for name in DIMENSIONS:
        stored[name] = publish_table(models[name], f"{location}/{name}")
        rows.append((name, "table", stored[name].count()))
    fact = facts.order_fact(models["delivered_orders"], *stored.values())
    fact = publish_table(fact, f"{location}/order_fact")
    rows.append(("order_fact", "table", fact.count()))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def publish_order_level_fact(order_rows: DataFrame, location: str) -> DataFrame:
    """Publish the fact with one row per delivered order; fails if an order id is missing or repeated."""
    fact = publish_table(orders.order_level_fact(orders.delivered_orders(order_rows)), location)
    if not (quality.check_unique(fact, "order_id").isEmpty() and quality.check_not_null(fact, "order_id").isEmpty()):
        raise ValueError(f"order_id is not a key of the order-level fact at {location}")
    return fact
