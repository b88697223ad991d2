WITH clean AS (
    SELECT *,
        sign(_n) * ((2 * abs(_n) + _d) // (2 * _d)) AS _pct
    FROM (
        SELECT *,
            CAST(round(tip_amount * 100) AS BIGINT) * 10000 AS _n,
            CAST(round(fare_amount * 100) AS BIGINT) AS _d
        FROM taxi_trips
        WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0
    )
)
SELECT md5(coalesce(CAST(full_date AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS date_id,
    full_date,
    CAST(dayofweek(full_date) AS INTEGER) AS day_of_week,
    CAST(month(full_date) AS INTEGER) AS month,
    CAST(year(full_date) AS INTEGER) AS year,
    coalesce(dayofweek(full_date) IN (0, 6), false) AS is_weekend
FROM (SELECT DISTINCT CAST(pickup_datetime AS DATE) AS full_date FROM clean)
