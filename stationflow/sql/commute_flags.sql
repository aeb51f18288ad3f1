WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1)
SELECT station_id, "timestamp",
       (hour("timestamp") BETWEEN 9 AND 17)::INT AS is_business_hours,
       (hour("timestamp") BETWEEN 7 AND 9)::INT AS is_morning_rush,
       (hour("timestamp") BETWEEN 17 AND 19)::INT AS is_evening_rush
FROM snap
