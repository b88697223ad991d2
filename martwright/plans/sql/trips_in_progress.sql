WITH rides AS (
    SELECT pickup_datetime AS started, dropoff_datetime AS ended FROM taxi_trips
    WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0 AND dropoff_datetime > pickup_datetime
), moments AS (
    SELECT moment, sum(starts) AS starts, sum(sum(change)) OVER (ORDER BY moment) AS under_way
    FROM (
        SELECT started AS moment, 1 AS starts, 1 AS change FROM rides
        UNION ALL SELECT ended, 0, -1 FROM rides
    ) GROUP BY moment
)
SELECT date_trunc('hour', moment) AS hour_start, CAST(sum(starts) AS BIGINT) AS pickups,
    CAST(max(under_way) AS BIGINT) AS peak_trips, arg_min(moment, (-under_way, moment)) AS peak_at
FROM moments WHERE starts > 0 GROUP BY date_trunc('hour', moment)
