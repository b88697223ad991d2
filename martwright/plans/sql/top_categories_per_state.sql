WITH delivered AS (
    SELECT order_id, order_item_id, customer_id, customer_city, customer_state, product_id, product_category_name_english, order_status, order_purchase_timestamp, payment_type, payment_value, price, freight_value, review_score, is_late_delivery, CAST(price + freight_value AS DECIMAL(13,2)) AS total_order_value
    FROM order_items
    WHERE order_status = 'delivered' AND payment_value IS NOT NULL
), r AS (
    SELECT customer_state, product_category_name_english, CAST(sum(total_order_value) AS DECIMAL(23,2)) AS revenue
    FROM delivered GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_state ORDER BY revenue DESC, product_category_name_english ASC NULLS LAST) AS rnk
    FROM r WHERE revenue IS NOT NULL
)
SELECT customer_state, CAST(rnk AS INTEGER) AS rank, product_category_name_english, revenue FROM ranked WHERE rnk <= 3
