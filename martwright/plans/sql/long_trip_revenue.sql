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
SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
    count(*) AS total_long_trips,
    CAST(sum(fare_amount) AS DECIMAL(20,2)) AS long_trip_revenue,
    CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_distance
FROM clean
WHERE trip_distance > 10
GROUP BY 1
ORDER BY pickup_date DESC NULLS FIRST
