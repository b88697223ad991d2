"""The declared data tests over the trip and order marts, as one report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators import history, orders, quality, trip_marts, trips
from martwright.plans.order_marts import build_order_marts


def quality_report(trip_rows: DataFrame, order_rows: DataFrame, order_fact: DataFrame | None = None) -> DataFrame:
    """One row per declared test with its failure count and ``pass``/``fail`` status.

    All row tests of a table are one aggregate over it, and so are the two tests of
    a key. They are branches of one plan, so a failing test never stops the others.
    ``order_fact`` is the published fact of these orders; without it the fact is built.
    """
    clean = trips.clean_trips(trip_rows)
    daily = trip_marts.daily_revenue(clean)
    long_daily = trip_marts.long_trip_revenue(trips.long_trips(clean))
    fact = build_order_marts(order_rows)["order_fact"] if order_fact is None else order_fact
    keys = {
        "clean_trips.trip_id": clean,
        "daily_revenue.pickup_date": daily,
        "incremental_trips.trip_id": history.incremental_trips(trip_rows),
        "long_trip_revenue.pickup_date": long_daily,
        "order_fact.order_id": fact,
    }
    results = [
        quality.count_key_failures(df, name.split(".")[1], f"unique:{name}", f"not_null:{name}") for name, df in keys.items()
    ]
    trip_tests = {f"not_null:clean_trips.{c}": F.col(c).isNull() for c in ("passenger_count", "trip_distance", "fare_amount")}
    trip_tests["negative_trip_amounts"] = quality.any_negative(quality.TRIP_AMOUNTS)
    order_tests = {f"not_null:delivered_orders.{c}": F.col(c).isNull() for c in ("payment_value", "price")}
    results += [
        quality.count_failures(clean, trip_tests),
        quality.count_failures(orders.delivered_orders(order_rows), order_tests),
        quality.count_failures(fact, {"negative_payments": quality.any_negative(["payment_value"])}),
    ]
    return quality.quality_summary(results)
