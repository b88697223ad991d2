SELECT 'customer' AS dimension, customer_id AS key_value, count(DISTINCT (customer_city, customer_state)) AS versions
FROM order_items WHERE order_status = 'delivered' AND payment_value IS NOT NULL
GROUP BY customer_id HAVING versions > 1
UNION ALL
SELECT 'product', product_id, count(DISTINCT (product_id, product_category_name_english)) AS versions
FROM order_items WHERE order_status = 'delivered' AND payment_value IS NOT NULL
GROUP BY product_id HAVING versions > 1
