"""Small hand-built inputs with odd rows, and builders for them."""

from __future__ import annotations

from datetime import datetime as T
from decimal import Decimal as D

from martwright.sources.schemas import ORDER_ITEM_SCHEMA, TRIP_SCHEMA


def trip(trip_id, pickup, passengers, distance, fare, tip, total, minutes, loaded=None):
    """One stored trip row; drop-off is derived only when pickup and minutes are known."""
    dropoff = None
    if pickup is not None and minutes is not None:
        from datetime import timedelta

        dropoff = pickup + timedelta(minutes=minutes)
    money = lambda v: None if v is None else D(v)
    return (
        trip_id,
        pickup,
        dropoff,
        passengers,
        money(distance),
        money(fare),
        money(tip),
        money(total),
        minutes,
        loaded or T(2024, 1, 10, 2, 0, 0),
    )


EDGE_TRIPS = [
    trip(1, T(2024, 1, 6, 10, 0, 0), 1, "10.00", "1.60", "0.23", "1.83", 59),
    trip(2, T(2024, 1, 6, 23, 59, 59), 2, "10.01", "200.00", "2.01", "202.01", 90),
    trip(3, T(2024, 1, 7, 0, 0, 0), 1, "1.00", "5.00", "-1.00", "4.00", 60),
    trip(4, T(2024, 1, 8, 8, 0, 0), 0, "3.00", "10.00", "1.00", "11.00", 120),
    trip(5, T(2024, 1, 8, 9, 0, 0), 1, "3.00", "0.00", "1.00", "1.00", -90),
    trip(6, T(2024, 1, 8, 10, 0, 0), 1, "2.00", "8.00", None, None, None),
    trip(7, None, 1, "2.00", "8.00", "0.00", "8.00", 10),
]


def trips_df(spark, rows=EDGE_TRIPS):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def order(order_id, item, customer, city, status, payment, price, freight, product="p1", category="toys",
          state="SP", ts=T(2018, 1, 6, 12, 0, 0), late=None, review=5, payment_type="credit_card"):
    money = lambda v: None if v is None else D(v)
    return (
        order_id, item, customer, city, state, product, category, status, ts, payment_type,
        money(payment), money(price), money(freight), review, late,
    )


EDGE_ORDERS = [
    order("o1", 1, "c1", "A", "delivered", "15.00", "10.00", "2.00"),
    order("o2", 1, "c1", "B", "delivered", "0.00", "10.00", None),
    order("o3", 1, "c2", "A", "delivered", "-1.00", "5.00", "1.00"),
    order("o4", 1, "c3", "A", "delivered", None, "5.00", "1.00"),
    order("o5", 1, "c4", "A", "Delivered", "6.00", "5.00", "1.00"),
]


def orders_df(spark, rows=EDGE_ORDERS):
    return spark.createDataFrame(rows, ORDER_ITEM_SCHEMA)
