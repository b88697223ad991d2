WITH m AS (SELECT max(loaded_at) AS newest_loaded_at FROM taxi_trips)
SELECT newest_loaded_at,
    CAST(epoch(TIMESTAMP '2024-04-11 00:00:00') - epoch(newest_loaded_at) AS BIGINT) AS age_seconds,
    CASE WHEN newest_loaded_at IS NULL THEN 'error'
         WHEN epoch(TIMESTAMP '2024-04-11 00:00:00') - epoch(newest_loaded_at) > 86400 THEN 'error'
         WHEN epoch(TIMESTAMP '2024-04-11 00:00:00') - epoch(newest_loaded_at) > 21600 THEN 'warn'
         ELSE 'pass' END AS status
FROM m
