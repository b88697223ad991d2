WITH delivered AS (
    SELECT order_id, order_item_id, customer_id, customer_city, customer_state, product_id, product_category_name_english, order_status, order_purchase_timestamp, payment_type, payment_value, price, freight_value, review_score, is_late_delivery, CAST(price + freight_value AS DECIMAL(13,2)) AS total_order_value
    FROM order_items
    WHERE order_status = 'delivered' AND payment_value IS NOT NULL
), pairs AS (
    SELECT DISTINCT customer_state, customer_city, order_id, review_score FROM delivered WHERE review_score IS NOT NULL
), scores AS (
    SELECT customer_state, customer_city, CASE WHEN count(review_score) = 0 THEN NULL ELSE CAST(sign(sum(review_score) * 100) * ((2 * abs(sum(review_score) * 100) + count(review_score)) // (2 * count(review_score))) AS DOUBLE) / 100 END AS avg_review_score
    FROM pairs GROUP BY 1, 2
), totals AS (
    SELECT customer_state, customer_city, count(DISTINCT order_id) AS orders, CAST(sum(total_order_value) AS DECIMAL(23,2)) AS revenue
    FROM delivered GROUP BY 1, 2
)
SELECT t.customer_state, t.customer_city, t.orders, t.revenue, s.avg_review_score
FROM totals t LEFT JOIN scores s
    ON t.customer_state IS NOT DISTINCT FROM s.customer_state AND t.customer_city IS NOT DISTINCT FROM s.customer_city
