WITH typed AS (
    SELECT source_file, line_number, received_at, trip_id AS raw_trip_id,
        CASE WHEN regexp_matches(trip_id, '^\s*([+-]?[0-9]+)\s*$') THEN TRY_CAST(regexp_extract(trip_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END AS p_trip_id,
        CASE WHEN regexp_matches(pickup_datetime, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS p_pickup,
        CASE WHEN regexp_matches(dropoff_datetime, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') THEN try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') END AS p_dropoff,
        CASE WHEN regexp_matches(passenger_count, '^\s*([+-]?[0-9]+)\s*$') THEN TRY_CAST(regexp_extract(passenger_count, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS p_passengers,
        CASE WHEN regexp_matches(trip_distance, '^\s*(-?[0-9]+(\.[0-9]{0,2})?)\s*$') THEN TRY_CAST(regexp_extract(trip_distance, '^\s*(-?[0-9]+(\.[0-9]{0,2})?)\s*$', 1) AS DECIMAL(38,2)) END AS p_distance,
        CASE WHEN regexp_matches(fare_amount, '^\s*(-?[0-9]+(\.[0-9]{0,2})?)\s*$') THEN TRY_CAST(regexp_extract(fare_amount, '^\s*(-?[0-9]+(\.[0-9]{0,2})?)\s*$', 1) AS DECIMAL(38,2)) END AS p_fare,
        CASE WHEN regexp_matches(tip_amount, '^\s*(-?[0-9]+(\.[0-9]{0,2})?)\s*$') THEN TRY_CAST(regexp_extract(tip_amount, '^\s*(-?[0-9]+(\.[0-9]{0,2})?)\s*$', 1) AS DECIMAL(38,2)) END AS p_tip,
        CASE WHEN regexp_matches(total_amount, '^\s*(-?[0-9]+(\.[0-9]{0,2})?)\s*$') THEN TRY_CAST(regexp_extract(total_amount, '^\s*(-?[0-9]+(\.[0-9]{0,2})?)\s*$', 1) AS DECIMAL(38,2)) END AS p_total
    FROM trip_csv
), checked AS (
    SELECT *,
        CASE WHEN p_trip_id IS NULL THEN 'trip_id'
             WHEN p_pickup IS NULL THEN 'pickup_datetime'
             WHEN p_dropoff IS NULL THEN 'dropoff_datetime'
             WHEN p_passengers IS NULL THEN 'passenger_count'
             WHEN p_distance IS NULL OR abs(p_distance) >= 100000000 THEN 'trip_distance'
             WHEN p_fare IS NULL OR abs(p_fare) >= 100000000 THEN 'fare_amount'
             WHEN p_tip IS NULL OR abs(p_tip) >= 100000000 THEN 'tip_amount'
             WHEN p_total IS NULL OR abs(p_total) >= 100000000 THEN 'total_amount'
        END AS reject_reason
    FROM typed
), parsed AS (
    SELECT source_file, line_number, p_trip_id AS trip_id,
        CAST(p_pickup AS TIMESTAMP) AS pickup_datetime, CAST(p_dropoff AS TIMESTAMP) AS dropoff_datetime,
        p_passengers AS passenger_count,
        CAST(p_distance AS DECIMAL(10,2)) AS trip_distance, CAST(p_fare AS DECIMAL(10,2)) AS fare_amount,
        CAST(p_tip AS DECIMAL(10,2)) AS tip_amount, CAST(p_total AS DECIMAL(10,2)) AS total_amount,
        CAST(trunc((epoch(p_dropoff) - epoch(p_pickup)) / 60) AS INTEGER) AS trip_duration_min,
        received_at AS loaded_at
    FROM checked WHERE reject_reason IS NULL
)
SELECT source_file, trip_id, count(*) AS lines,
    count(DISTINCT (pickup_datetime, dropoff_datetime, passenger_count, trip_distance, fare_amount, tip_amount, total_amount, trip_duration_min)) AS versions,
    min(line_number) AS first_line
FROM parsed GROUP BY 1, 2 HAVING count(*) > 1
