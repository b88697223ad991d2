SELECT order_status AS raw_status, count(*) AS rows, count(payment_value) AS rows_with_payment
FROM order_items
WHERE order_status <> 'delivered' AND lower(trim(order_status, ' ')) = 'delivered'
GROUP BY 1
