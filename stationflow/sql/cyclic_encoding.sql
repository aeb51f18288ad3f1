WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1)
SELECT station_id, "timestamp",
       sin(hour("timestamp") * 2 * pi() / 24) AS hour_sin, cos(hour("timestamp") * 2 * pi() / 24) AS hour_cos,
       sin((isodow("timestamp") - 1) * 2 * pi() / 7) AS day_sin, cos((isodow("timestamp") - 1) * 2 * pi() / 7) AS day_cos,
       sin(month("timestamp") * 2 * pi() / 12) AS month_sin, cos(month("timestamp") * 2 * pi() / 12) AS month_cos
FROM snap
