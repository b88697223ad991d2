"""Estimates stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from martwright.operators import approx, orders, trips
from martwright.sources.tables import read_table
from tables import data_dir


def test_distinct_estimates_within_five_percent(spark):
    delivered = orders.delivered_orders(read_table(spark, data_dir("sf0.01"), "order_items"))
    exact = {r[0]: r[1] for r in delivered.groupBy("customer_state").agg(F.count_distinct("customer_id")).collect()}
    for r in approx.approx_distinct_customers_by_state(delivered).collect():
        assert abs(r.distinct_customers_estimate - exact[r.customer_state]) <= 0.05 * exact[r.customer_state]
    ts = F.col("order_purchase_timestamp")
    exact = {(r[0], r[1]): r[2] for r in delivered.groupBy(F.year(ts), F.month(ts)).agg(F.count_distinct("order_id")).collect()}
    got = approx.approx_distinct_orders_by_month(delivered).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.orders_estimate - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]


def test_fare_quantiles_are_near_the_exact_ranks(spark):
    clean = trips.clean_trips(read_table(spark, data_dir("sf0.01"), "taxi_trips"))
    fares = {}
    for r in clean.where(F.col("pickup_datetime").isNotNull()).select(F.to_date("pickup_datetime").alias("d"), "fare_amount").collect():
        fares.setdefault(r.d, []).append(float(r.fare_amount))
    for r in approx.approx_fare_quantiles_by_day(clean).collect():
        values = sorted(fares[r.pickup_date])
        n = len(values)
        assert r.n == n
        assert r.fare_p50 <= r.fare_p90 <= r.fare_p99
        for q, v in ((0.5, r.fare_p50), (0.9, r.fare_p90), (0.99, r.fare_p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "estimate must be a fare of that day"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_cover_every_product_above_one_percent(spark):
    rows = read_table(spark, data_dir("sf0.01"), "order_items")
    n = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy("product_id").count().collect()}
    got = {r.product_id: r.rows_estimate for r in approx.approx_top_products(rows).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n
