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
), b AS (
    SELECT CAST(pickup_datetime AS DATE) AS d, count(*) AS n, CAST(sum(total_amount) AS DECIMAL(20,2)) AS rev FROM clean GROUP BY 1
), a AS (
    SELECT CAST(pickup_datetime AS DATE) AS d, count(*) AS n, CAST(sum(total_amount) AS DECIMAL(20,2)) AS rev FROM clean2 GROUP BY 1
)
SELECT coalesce(b.d, a.d) AS pickup_date, coalesce(b.n, 0) AS trips_before, coalesce(a.n, 0) AS trips_after,
    b.rev AS revenue_before, a.rev AS revenue_after,
    CAST(coalesce(a.rev, 0) - coalesce(b.rev, 0) AS DECIMAL(21,2)) AS revenue_change
FROM b FULL OUTER JOIN a ON b.d IS NOT DISTINCT FROM a.d
