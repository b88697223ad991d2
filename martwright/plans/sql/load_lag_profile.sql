SELECT CAST(loaded_at AS DATE) AS load_date,
    count(*) AS rows,
    min(CAST(pickup_datetime AS DATE)) AS earliest_pickup_date,
    max(CAST(pickup_datetime AS DATE)) AS latest_pickup_date,
    CAST(max(CAST(loaded_at AS DATE) - CAST(pickup_datetime AS DATE)) AS INTEGER) AS max_lag_days
FROM taxi_trips
GROUP BY 1
