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
SELECT passenger_count,
    count(*) AS trips,
    count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
    CASE WHEN count(_pct) = 0 THEN NULL ELSE CAST(sign(sum(_pct)) * ((2 * abs(sum(_pct)) + count(_pct)) // (2 * count(_pct))) AS DOUBLE) / 100 END AS avg_tip_percentage
FROM clean
GROUP BY 1
