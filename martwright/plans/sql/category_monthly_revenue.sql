WITH delivered AS (
    SELECT order_id, order_item_id, customer_id, customer_city, customer_state, product_id, product_category_name_english, order_status, order_purchase_timestamp, payment_type, payment_value, price, freight_value, review_score, is_late_delivery, CAST(price + freight_value AS DECIMAL(13,2)) AS total_order_value
    FROM order_items
    WHERE order_status = 'delivered' AND payment_value IS NOT NULL
)
SELECT product_category_name_english,
    CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
    CAST(sum(total_order_value) AS DECIMAL(23,2)) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS item_rows
FROM delivered GROUP BY 1, 2, 3
