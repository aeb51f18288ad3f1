WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1)
SELECT station_id, CAST("timestamp" AS DATE) AS date,
       avg(bikes_available)::DOUBLE AS avg_bikes_available,
       min(bikes_available) AS min_bikes_available,
       max(bikes_available) AS max_bikes_available,
       stddev_samp(bikes_available)::DOUBLE AS stddev_bikes_available,
       count(*) AS num_observations
FROM snap GROUP BY 1, 2
