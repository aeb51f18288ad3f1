WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1)
SELECT station_id, (isodow("timestamp") - 1)::INT AS day_of_week, hour("timestamp")::INT AS hour_of_day,
       avg(bikes_available)::DOUBLE AS avg_bikes_available, count(*) AS num_observations
FROM snap GROUP BY 1, 2, 3
