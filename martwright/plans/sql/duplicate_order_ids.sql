-- An item row appears once per combination of its customer's and its product's dimension rows.
WITH items AS (
    SELECT * FROM order_items WHERE order_status = 'delivered' AND payment_value IS NOT NULL
), places AS (
    SELECT customer_id, count(DISTINCT (customer_city, customer_state)) AS customer_rows FROM items GROUP BY customer_id
), categories AS (
    SELECT product_id, count(DISTINCT (product_id, product_category_name_english)) AS product_rows FROM items GROUP BY product_id
)
SELECT order_id, CAST(sum(customer_rows * product_rows) AS BIGINT) AS occurrences
FROM items JOIN places USING (customer_id) JOIN categories USING (product_id)
GROUP BY order_id HAVING occurrences > 1
