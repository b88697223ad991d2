SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
    count(*) FILTER (WHERE fare_amount = 0) AS zero_fare_trips,
    count(*) FILTER (WHERE fare_amount < 0) AS negative_fare_trips,
    CAST(sum(fare_amount) FILTER (WHERE fare_amount < 0) AS DECIMAL(20,2)) AS refunded_fare
FROM taxi_trips
WHERE fare_amount <= 0
GROUP BY 1
