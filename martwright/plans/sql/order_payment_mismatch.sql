WITH delivered AS (
    SELECT order_id, order_item_id, customer_id, customer_city, customer_state, product_id, product_category_name_english, order_status, order_purchase_timestamp, payment_type, payment_value, price, freight_value, review_score, is_late_delivery, CAST(price + freight_value AS DECIMAL(13,2)) AS total_order_value
    FROM order_items
    WHERE order_status = 'delivered' AND payment_value IS NOT NULL
), items AS (
    SELECT DISTINCT * FROM delivered
), per AS (
    SELECT order_id, count(*) AS items,
        CASE WHEN count(total_order_value) = count(*) THEN CAST(sum(total_order_value) AS DECIMAL(23,2)) END AS items_value
    FROM items GROUP BY 1
), pay AS (
    SELECT DISTINCT order_id, payment_value FROM items
)
SELECT p.order_id, p.payment_value, per.items, per.items_value,
    CAST(p.payment_value - per.items_value AS DECIMAL(24,2)) AS difference
FROM pay p JOIN per USING (order_id)
WHERE per.items_value IS NULL OR p.payment_value <> per.items_value
