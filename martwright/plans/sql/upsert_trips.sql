WITH newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS _rn FROM trip_corrections
    ) WHERE _rn = 1
)
SELECT trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, trip_duration_min, loaded_at FROM newest
UNION ALL
SELECT trip_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, trip_duration_min, loaded_at FROM taxi_trips WHERE trip_id NOT IN (SELECT trip_id FROM newest)
