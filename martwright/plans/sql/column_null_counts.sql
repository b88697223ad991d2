SELECT 'taxi_trips' AS table_name, 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL) AS null_rows, count(*) AS total_rows FROM taxi_trips
UNION ALL
SELECT 'taxi_trips' AS table_name, 'pickup_datetime' AS column_name, count(*) FILTER (WHERE pickup_datetime IS NULL) AS null_rows, count(*) AS total_rows FROM taxi_trips
UNION ALL
SELECT 'taxi_trips' AS table_name, 'dropoff_datetime' AS column_name, count(*) FILTER (WHERE dropoff_datetime IS NULL) AS null_rows, count(*) AS total_rows FROM taxi_trips
UNION ALL
SELECT 'taxi_trips' AS table_name, 'passenger_count' AS column_name, count(*) FILTER (WHERE passenger_count IS NULL) AS null_rows, count(*) AS total_rows FROM taxi_trips
UNION ALL
SELECT 'taxi_trips' AS table_name, 'trip_distance' AS column_name, count(*) FILTER (WHERE trip_distance IS NULL) AS null_rows, count(*) AS total_rows FROM taxi_trips
UNION ALL
SELECT 'taxi_trips' AS table_name, 'fare_amount' AS column_name, count(*) FILTER (WHERE fare_amount IS NULL) AS null_rows, count(*) AS total_rows FROM taxi_trips
UNION ALL
SELECT 'taxi_trips' AS table_name, 'tip_amount' AS column_name, count(*) FILTER (WHERE tip_amount IS NULL) AS null_rows, count(*) AS total_rows FROM taxi_trips
UNION ALL
SELECT 'taxi_trips' AS table_name, 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount IS NULL) AS null_rows, count(*) AS total_rows FROM taxi_trips
UNION ALL
SELECT 'taxi_trips' AS table_name, 'trip_duration_min' AS column_name, count(*) FILTER (WHERE trip_duration_min IS NULL) AS null_rows, count(*) AS total_rows FROM taxi_trips
UNION ALL
SELECT 'taxi_trips' AS table_name, 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS null_rows, count(*) AS total_rows FROM taxi_trips
UNION ALL
SELECT 'order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'order_items', 'order_item_id', count(*) FILTER (WHERE order_item_id IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'order_items', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'order_items', 'customer_city', count(*) FILTER (WHERE customer_city IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'order_items', 'customer_state', count(*) FILTER (WHERE customer_state IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'order_items', 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'order_items', 'product_category_name_english', count(*) FILTER (WHERE product_category_name_english IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'order_items', 'order_status', count(*) FILTER (WHERE order_status IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'order_items', 'order_purchase_timestamp', count(*) FILTER (WHERE order_purchase_timestamp IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'order_items', 'payment_type', count(*) FILTER (WHERE payment_type IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'order_items', 'payment_value', count(*) FILTER (WHERE payment_value IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'order_items', 'price', count(*) FILTER (WHERE price IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'order_items', 'freight_value', count(*) FILTER (WHERE freight_value IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'order_items', 'review_score', count(*) FILTER (WHERE review_score IS NULL), count(*) FROM order_items
UNION ALL
SELECT 'order_items', 'is_late_delivery', count(*) FILTER (WHERE is_late_delivery IS NULL), count(*) FROM order_items
