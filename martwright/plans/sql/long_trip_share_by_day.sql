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
    count(*) AS total_trips,
    count(*) FILTER (WHERE trip_distance > 10) AS long_trips,
    CAST(count(*) FILTER (WHERE trip_distance > 10) AS DOUBLE) / count(*) AS long_share
FROM clean
GROUP BY 1
