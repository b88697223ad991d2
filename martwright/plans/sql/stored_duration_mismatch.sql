WITH t AS (
    SELECT trip_id, trip_duration_min,
        CAST(trunc(epoch(dropoff_datetime) - epoch(pickup_datetime)) AS BIGINT) AS _secs
    FROM taxi_trips
), c AS (
    SELECT trip_id, trip_duration_min,
        CAST(CASE WHEN _secs >= 0 THEN _secs // 60 ELSE -((-_secs) // 60) END AS BIGINT) AS computed_min
    FROM t
)
SELECT trip_id, trip_duration_min, computed_min
FROM c
WHERE CAST(trip_duration_min AS BIGINT) IS DISTINCT FROM computed_min
