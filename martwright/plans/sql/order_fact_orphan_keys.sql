-- An item row appears once per combination of its customer's and its product's dimension rows.
-- Both ids are always set and listed in their dimensions, so only a missing purchase time leaves a key open.
WITH items AS (
    SELECT * FROM order_items WHERE order_status = 'delivered' AND payment_value IS NOT NULL
), places AS (
    SELECT customer_id, count(DISTINCT (customer_city, customer_state)) AS customer_rows FROM items GROUP BY customer_id
), categories AS (
    SELECT product_id, count(DISTINCT (product_id, product_category_name_english)) AS product_rows FROM items GROUP BY product_id
)
SELECT order_id, customer_id, product_id, CAST(NULL AS VARCHAR) AS date_id, 'date' AS missing_key
FROM (
    SELECT order_id, customer_id, product_id, unnest(range(customer_rows * product_rows))
    FROM items JOIN places USING (customer_id) JOIN categories USING (product_id)
    WHERE order_purchase_timestamp IS NULL
)
