WITH delivered AS (
    SELECT order_id, order_item_id, customer_id, customer_city, customer_state, product_id, product_category_name_english, order_status, order_purchase_timestamp, payment_type, payment_value, price, freight_value, review_score, is_late_delivery, CAST(price + freight_value AS DECIMAL(13,2)) AS total_order_value
    FROM order_items
    WHERE order_status = 'delivered' AND payment_value IS NOT NULL
)
SELECT count(*) FILTER (WHERE is_late_delivery) AS late_rows,
    count(is_late_delivery) AS flagged_rows,
    CASE WHEN count(is_late_delivery) = 0 THEN NULL
         ELSE CAST(count(*) FILTER (WHERE is_late_delivery) AS DOUBLE) / count(is_late_delivery) END AS late_rate FROM delivered
