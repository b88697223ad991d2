SELECT source_file, min(received_at) AS received_at, count(*) AS row_count, count(*) >= 100 AS passes
FROM trip_csv GROUP BY 1
