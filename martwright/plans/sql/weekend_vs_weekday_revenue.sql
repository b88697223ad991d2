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
SELECT coalesce(dayofweek(pickup_datetime) IN (0, 6), false) AS is_weekend,
    count(*) AS trips,
    CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
    count(DISTINCT CAST(pickup_datetime AS DATE)) AS days,
    CASE WHEN count(DISTINCT CAST(pickup_datetime AS DATE)) = 0 THEN NULL
         ELSE CAST(sum(total_amount) AS DOUBLE) / count(DISTINCT CAST(pickup_datetime AS DATE)) END AS revenue_per_day
FROM clean
GROUP BY 1
