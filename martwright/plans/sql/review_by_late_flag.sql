WITH delivered AS (
    SELECT order_id, order_item_id, customer_id, customer_city, customer_state, product_id, product_category_name_english, order_status, order_purchase_timestamp, payment_type, payment_value, price, freight_value, review_score, is_late_delivery, CAST(price + freight_value AS DECIMAL(13,2)) AS total_order_value
    FROM order_items
    WHERE order_status = 'delivered' AND payment_value IS NOT NULL
), triples AS (
    SELECT DISTINCT order_id, is_late_delivery, review_score FROM delivered
)
SELECT is_late_delivery, count(DISTINCT order_id) AS orders, CASE WHEN count(review_score) = 0 THEN NULL ELSE CAST(sign(sum(review_score) * 100) * ((2 * abs(sum(review_score) * 100) + count(review_score)) // (2 * count(review_score))) AS DOUBLE) / 100 END AS avg_review_score
FROM triples GROUP BY 1
