"""Order staging, the fan-out of the order fact and the order questions."""

from decimal import Decimal as D

from martwright.operators import dimensions, facts, orders, quality
from martwright.plans.order_marts import build_order_marts
from cases import order, orders_df


def test_delivered_filter_and_order_value(spark):
    delivered = {r.order_id: r for r in orders.delivered_orders(orders_df(spark)).collect()}
    assert sorted(delivered) == ["o1", "o2", "o3"]
    assert delivered["o1"].total_order_value == D("12.00")
    assert delivered["o2"].total_order_value is None


def test_fact_fans_out_on_ambiguous_customer(spark):
    star = build_order_marts(orders_df(spark))
    fact = star["order_fact"].collect()
    per_order = {}
    for r in fact:
        per_order[r.order_id] = per_order.get(r.order_id, 0) + 1
    assert per_order == {"o1": 2, "o2": 2, "o3": 1}
    assert [r.order_id for r in quality.negative_payments(star["order_fact"]).collect()] == ["o3"]
    dup = {r.order_id: r.occurrences for r in quality.check_unique(star["order_fact"], "order_id").collect()}
    assert dup == {"o1": 2, "o2": 2}
    fan = {(r.dimension, r.key_value): r.versions for r in quality.dimension_fanout_keys(star["customer_dim"], star["product_dim"]).collect()}
    assert fan == {("customer", "c1"): 2}


def test_spelling_variants(spark):
    rows = orders_df(spark, [
        order("a", 1, "c", "X", " delivered", "1.00", "1.00", "0.00"),
        order("b", 1, "c", "X", " delivered", None, "1.00", "0.00"),
        order("c", 1, "c", "X", "Delivered", "1.00", "1.00", "0.00"),
        order("d", 1, "c", "X", "delivered", "1.00", "1.00", "0.00"),
        order("e", 1, "c", "X", "shipped", "1.00", "1.00", "0.00"),
    ])
    got = {r.raw_status: (r.rows, r.rows_with_payment) for r in orders.delivered_spelling_variants(rows).collect()}
    assert got == {" delivered": (2, 1), "Delivered": (1, 1)}


def test_review_mean_counts_each_order_once(spark):
    rows = orders_df(spark, [
        order("a", 1, "c1", "X", "delivered", "9.00", "1.00", "0.00", review=5),
        order("a", 2, "c1", "X", "delivered", "9.00", "1.00", "0.00", review=5),
        order("a", 3, "c1", "X", "delivered", "9.00", "1.00", "0.00", review=5),
        order("b", 1, "c2", "X", "delivered", "9.00", "1.00", "0.00", review=2),
        order("c", 1, "c3", "X", "delivered", "9.00", "1.00", "0.00", review=None),
        order("d", 1, "c3", None, "delivered", "9.00", "1.00", "0.00", review=1),
    ])
    got = {(r.customer_state, r.customer_city): r for r in orders.performance_by_location(orders.delivered_orders(rows)).collect()}
    assert got[("SP", "X")].orders == 3
    assert got[("SP", "X")].avg_review_score == 3.5
    assert got[("SP", "X")].revenue == D("5.00")
    assert got[("SP", None)].avg_review_score == 1.0


def test_payment_mismatch(spark):
    rows = orders_df(spark, [
        order("a", 1, "c", "X", "delivered", "12.00", "5.00", "1.00"),
        order("a", 2, "c", "X", "delivered", "12.00", "5.00", "1.00"),
        order("a", 2, "c", "X", "delivered", "12.00", "5.00", "1.00"),
        order("b", 1, "c", "X", "delivered", "7.00", "5.00", "1.00"),
        order("n", 1, "c", "X", "delivered", "7.00", "5.00", None),
    ])
    got = {r.order_id: (r.items, r.items_value, r.difference) for r in orders.order_payment_mismatch(orders.delivered_orders(rows)).collect()}
    assert got == {"b": (1, D("6.00"), D("1.00")), "n": (1, None, None)}


def test_top_categories_ties_and_nulls(spark):
    rows = orders_df(spark, [
        order("a", 1, "c", "X", "delivered", "1", "5.00", "0.00", category="b"),
        order("b", 1, "c", "X", "delivered", "1", "5.00", "0.00", category="a"),
        order("c", 1, "c", "X", "delivered", "1", "5.00", "0.00", category=None),
        order("d", 1, "c", "X", "delivered", "1", "9.00", "0.00", category="z"),
        order("e", 1, "c", "X", "delivered", "1", None, "0.00", category="nullrev"),
    ])
    got = [(r.rank, r.product_category_name_english) for r in orders.top_categories_per_state(orders.delivered_orders(rows)).orderBy("rank").collect()]
    assert got == [(1, "z"), (2, "a"), (3, "b")]


def test_orphan_keys_report_each_missing_dimension(spark):
    delivered = orders.delivered_orders(orders_df(spark))
    customers = dimensions.customer_dim(delivered).where("customer_id != 'c2'")
    products = dimensions.product_dim(delivered)
    dates = dimensions.order_date_dim(delivered)
    fact = facts.order_fact(delivered, dimensions.customer_dim(delivered), products, dates)
    rows = quality.order_fact_orphan_keys(fact, customers, products, dates).collect()
    assert [(r.order_id, r.missing_key) for r in rows] == [("o3", "customer")]
