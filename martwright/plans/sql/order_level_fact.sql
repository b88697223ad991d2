WITH items AS (
    SELECT DISTINCT * FROM order_items WHERE order_status = 'delivered' AND payment_value IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) AS place,
        count(*) OVER (PARTITION BY order_id) AS items,
        sum(price + freight_value) OVER (PARTITION BY order_id) AS items_value
    FROM items
), products AS (
    SELECT order_id, count(DISTINCT product_id) AS products FROM items GROUP BY order_id
)
SELECT order_id, customer_id, customer_city, customer_state, md5(strftime(order_purchase_timestamp, '%Y-%m-%d')) AS date_id,
    payment_type, payment_value, items, products, CAST(items_value AS DECIMAL(23,2)) AS items_value, review_score, is_late_delivery
FROM numbered JOIN products USING (order_id) WHERE place = 1
