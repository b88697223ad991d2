SELECT * FROM trip_corrections
WHERE (SELECT max(loaded_at) FROM taxi_trips) IS NULL OR loaded_at > (SELECT max(loaded_at) FROM taxi_trips)
