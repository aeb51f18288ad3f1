WITH snap AS (
  SELECT * FROM status_history WHERE "timestamp" >= (SELECT max("timestamp") FROM status_history) - INTERVAL 7 DAYS
  QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
wx AS (SELECT * FROM weather QUALIFY row_number() OVER (PARTITION BY "timestamp" ORDER BY created_at, weather_id) = 1),
series AS (
  SELECT station_id, "timestamp", lag(bikes_available, 1) OVER w AS l1, lag(bikes_available, 24) OVER w AS l24, lag(bikes_available, 168) OVER w AS l168,
         avg(bikes_available) OVER w3 AS m3, stddev_samp(bikes_available) OVER w3 AS s3
  FROM snap WINDOW w AS (PARTITION BY station_id ORDER BY "timestamp"), w3 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS 2 PRECEDING)),
fresh AS (
  SELECT * FROM series WHERE "timestamp" >= (SELECT max("timestamp") FROM status_history) - INTERVAL 24 HOURS
    AND (station_id, "timestamp") NOT IN (SELECT (station_id, "timestamp") FROM features WHERE feature_version = 'v1.0')),
near AS (
  SELECT f.station_id, f."timestamp", w.temperature, w.humidity, w.wind_speed, w.precipitation, w.weather_condition
  FROM fresh f JOIN wx w ON abs(epoch_us(w."timestamp") - epoch_us(f."timestamp")) <= 3600000000
  QUALIFY row_number() OVER (PARTITION BY f.station_id, f."timestamp" ORDER BY abs(epoch_us(w."timestamp") - epoch_us(f."timestamp")), w."timestamp") = 1),
mean AS (SELECT avg(bikes_available) AS m FROM snap)
SELECT station_id, "timestamp", hour("timestamp")::INT AS hour_of_day, (isodow("timestamp") - 1)::INT AS day_of_week, month("timestamp")::INT AS month,
       (isodow("timestamp") >= 6)::INT AS is_weekend, (isodow("timestamp") < 6)::INT AS is_weekday,
       (isodow("timestamp") < 6 AND hour("timestamp") BETWEEN 7 AND 9)::INT AS is_morning_rush,
       (isodow("timestamp") < 6 AND hour("timestamp") BETWEEN 17 AND 19)::INT AS is_evening_rush,
       coalesce(l1, m)::DOUBLE AS bikes_lag_1h, coalesce(l24, m)::DOUBLE AS bikes_lag_24h, coalesce(l168, m)::DOUBLE AS bikes_lag_168h,
       m3 AS bikes_rolling_mean_3h, coalesce(s3, 0) AS bikes_rolling_std_3h, coalesce(temperature, 15)::DOUBLE AS temperature,
       coalesce(humidity, 65)::DOUBLE AS humidity, coalesce(wind_speed, 5)::DOUBLE AS wind_speed, coalesce(precipitation, 0)::DOUBLE AS precipitation,
       coalesce(weather_condition, 'Clear') AS weather_condition
FROM fresh LEFT JOIN near USING (station_id, "timestamp"), mean
