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
), opened AS (
    SELECT r.* FROM run2 r LEFT JOIN taxi_trips s USING (trip_id)
    WHERE s.trip_id IS NULL OR r.loaded_at > s.loaded_at
), versions AS (
    SELECT s.*, o.loaded_at AS _close FROM taxi_trips s LEFT JOIN opened o USING (trip_id)
    UNION ALL
    SELECT *, NULL FROM opened
)
SELECT md5(coalesce(CAST(trip_id AS VARCHAR), '') || '|' || coalesce(strftime(loaded_at, '%Y-%m-%d %H:%M:%S'), '')) AS scd_id, trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, trip_duration_min, loaded_at, loaded_at AS updated_at, loaded_at AS valid_from,
    CAST(_close AS TIMESTAMP) AS valid_to
FROM versions
