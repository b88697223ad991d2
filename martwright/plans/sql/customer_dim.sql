SELECT DISTINCT customer_id, customer_city, customer_state
FROM order_items
WHERE order_status = 'delivered' AND payment_value IS NOT NULL
