SELECT
    md5(ifnull(strftime(day, '%Y-%m-%d'), '_dbt_utils_surrogate_key_null_')) AS date_id,
    day AS full_date,
    CAST(month(day) AS INTEGER) AS month,
    CAST(year(day) AS INTEGER) AS year,
    ifnull(isodow(day) >= 6, false) AS is_weekend
FROM (SELECT order_purchase_timestamp::DATE AS day FROM order_items WHERE order_status = 'delivered' AND payment_value IS NOT NULL GROUP BY day)
