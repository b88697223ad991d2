-- An item row that stands k times in the delivered orders is expected k times; its ambiguous keys repeat it in the fact.
WITH items AS (
    SELECT *, CAST(price + freight_value AS DECIMAL(13,2)) AS total_order_value
    FROM order_items WHERE order_status = 'delivered' AND payment_value IS NOT NULL
), places AS (
    SELECT customer_id, count(DISTINCT (customer_city, customer_state)) AS customer_rows FROM items GROUP BY customer_id
), categories AS (
    SELECT product_id, count(DISTINCT (product_id, product_category_name_english)) AS product_rows FROM items GROUP BY product_id
)
SELECT order_id, customer_id, product_id, payment_type, payment_value, price, freight_value, total_order_value, review_score,
    is_late_delivery, 'unexpected' AS issue, count(*) AS expected_rows, CAST(sum(customer_rows * product_rows) AS BIGINT) AS actual_rows
FROM items JOIN places USING (customer_id) JOIN categories USING (product_id)
GROUP BY ALL
HAVING sum(customer_rows * product_rows) > count(*)
