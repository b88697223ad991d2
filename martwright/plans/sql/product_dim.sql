SELECT DISTINCT product_id, product_category_name_english
FROM order_items
WHERE order_status = 'delivered' AND payment_value IS NOT NULL
