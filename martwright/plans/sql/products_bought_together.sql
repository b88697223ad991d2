WITH sold AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE order_status = 'delivered' AND payment_value IS NOT NULL
), totals AS (
    SELECT product_id, count(*) AS n FROM sold GROUP BY product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders, ta.n AS orders_a, tb.n AS orders_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM sold) / (ta.n::DOUBLE * tb.n) AS lift
FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN totals ta ON ta.product_id = a.product_id JOIN totals tb ON tb.product_id = b.product_id
GROUP BY a.product_id, b.product_id, ta.n, tb.n
