WITH purchases AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM order_items WHERE order_status = 'delivered' AND payment_value IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), cohorts AS (
    SELECT customer_id, min(month) AS cohort_month FROM purchases GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS customers,
    cohort_size, count(*)::DOUBLE / cohort_size AS retention_rate
FROM purchases JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
