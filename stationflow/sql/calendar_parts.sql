WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1)
SELECT station_id, "timestamp", hour("timestamp")::INT AS hour_of_day,
       (isodow("timestamp") - 1)::INT AS day_of_week, day("timestamp")::INT AS day_of_month,
       month("timestamp")::INT AS month, quarter("timestamp")::INT AS quarter,
       year("timestamp")::INT AS year, weekofyear("timestamp")::INT AS week_of_year,
       (isodow("timestamp") >= 6)::INT AS is_weekend, (isodow("timestamp") < 6)::INT AS is_weekday
FROM snap
