WITH t AS (
    SELECT *,
        CAST(round(tip_amount * 100) AS BIGINT) * 10000 * sign(CAST(round(fare_amount * 100) AS BIGINT)) AS _n,
        abs(CAST(round(fare_amount * 100) AS BIGINT)) AS _d
    FROM taxi_trips
)
SELECT trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, trip_duration_min,
    CAST(trunc(trip_duration_min / 60) AS DOUBLE) AS trip_duration_hour,
    CASE WHEN _d = 0 OR _n IS NULL THEN NULL
         ELSE CAST(sign(_n) * ((2 * abs(_n) + _d) // (2 * _d)) AS DOUBLE) / 100 END AS tip_percentage,
    loaded_at
FROM t
