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
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
    count(*) AS trips,
    CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
    avg(CAST(trip_duration_min AS DOUBLE)) AS avg_duration_min
FROM clean
GROUP BY 1
