WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
s AS (SELECT avg(bikes_available::DOUBLE) AS m, stddev_samp(bikes_available::DOUBLE) AS sd FROM snap)
SELECT station_id, "timestamp", bikes_available FROM snap, s
WHERE bikes_available IS NOT NULL AND (sd IS NULL OR sd = 0 OR abs(bikes_available - m) / sd < 3.0)
