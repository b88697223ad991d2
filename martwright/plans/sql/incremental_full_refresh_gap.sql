WITH newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS _rn FROM trip_corrections
    ) WHERE _rn = 1
), run2 AS (
    SELECT n.trip_id, n.pickup_datetime, n.dropoff_datetime, n.passenger_count, n.trip_distance, n.fare_amount, n.tip_amount, n.total_amount, n.trip_duration_min, n.loaded_at FROM newest n LEFT JOIN taxi_trips s USING (trip_id)
    WHERE s.trip_id IS NULL OR n.loaded_at > s.loaded_at
    UNION ALL
    SELECT s.trip_id, s.pickup_datetime, s.dropoff_datetime, s.passenger_count, s.trip_distance, s.fare_amount, s.tip_amount, s.total_amount, s.trip_duration_min, s.loaded_at FROM taxi_trips s LEFT JOIN newest n USING (trip_id)
    WHERE n.trip_id IS NULL OR NOT (n.loaded_at > s.loaded_at) OR s.loaded_at IS NULL
), clean AS (
    SELECT *,
        sign(_n) * ((2 * abs(_n) + _d) // (2 * _d)) AS _pct
    FROM (
        SELECT *,
            CAST(round(tip_amount * 100) AS BIGINT) * 10000 AS _n,
            CAST(round(fare_amount * 100) AS BIGINT) AS _d
        FROM taxi_trips
        WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0
    )
), clean2 AS (
    SELECT *,
        sign(_n) * ((2 * abs(_n) + _d) // (2 * _d)) AS _pct
    FROM (
        SELECT *,
            CAST(round(tip_amount * 100) AS BIGINT) * 10000 AS _n,
            CAST(round(fare_amount * 100) AS BIGINT) AS _d
        FROM run2
        WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0
    )
), first AS (
    SELECT trip_id, pickup_datetime, trip_distance, fare_amount, CAST(_pct AS DOUBLE) / 100 AS tip_percentage, loaded_at FROM clean
), changes AS (
    SELECT trip_id, pickup_datetime, trip_distance, fare_amount, CAST(_pct AS DOUBLE) / 100 AS tip_percentage, loaded_at FROM clean2
    WHERE (SELECT max(loaded_at) FROM first) IS NULL OR loaded_at > (SELECT max(loaded_at) FROM first)
), second AS (
    SELECT * FROM first WHERE trip_id NOT IN (SELECT trip_id FROM changes)
    UNION ALL
    SELECT * FROM changes
), refresh AS (
    SELECT trip_id, pickup_datetime, trip_distance, fare_amount, CAST(_pct AS DOUBLE) / 100 AS tip_percentage, loaded_at FROM clean2
)
SELECT coalesce(i.trip_id, r.trip_id) AS trip_id,
    CASE WHEN i.trip_id IS NULL THEN 'missing' WHEN r.trip_id IS NULL THEN 'extra' ELSE 'stale' END AS issue
FROM second i FULL OUTER JOIN refresh r ON i.trip_id = r.trip_id
WHERE i.trip_id IS NULL OR r.trip_id IS NULL
   OR i.pickup_datetime IS DISTINCT FROM r.pickup_datetime
   OR i.trip_distance IS DISTINCT FROM r.trip_distance
   OR i.fare_amount IS DISTINCT FROM r.fare_amount
   OR i.tip_percentage IS DISTINCT FROM r.tip_percentage
   OR i.loaded_at IS DISTINCT FROM r.loaded_at
