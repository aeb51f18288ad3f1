WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
req AS (SELECT request_id, station_id, coalesce("timestamp", submitted_at + INTERVAL 1 HOUR) AS t, weather_data FROM forecast_requests),
h AS (
  SELECT r.request_id, s.bikes_available AS b, s.docks_available AS d,
         row_number() OVER (PARTITION BY r.request_id ORDER BY s."timestamp" DESC) AS k
  FROM req r JOIN snap s ON s.station_id = r.station_id AND s."timestamp" >= r.t - INTERVAL 168 HOUR AND s."timestamp" < r.t),
pit AS (
  SELECT r.request_id,
         coalesce(max(b) FILTER (WHERE k = 1), 0)::DOUBLE AS bikes_lag_1h, coalesce(max(b) FILTER (WHERE k = 6), 0)::DOUBLE AS bikes_lag_6h,
         coalesce(max(b) FILTER (WHERE k = 24), 0)::DOUBLE AS bikes_lag_24h, coalesce(max(d) FILTER (WHERE k = 1), 0)::DOUBLE AS docks_lag_1h,
         coalesce(max(d) FILTER (WHERE k = 6), 0)::DOUBLE AS docks_lag_6h, coalesce(max(d) FILTER (WHERE k = 24), 0)::DOUBLE AS docks_lag_24h,
         coalesce(avg(b::DOUBLE) FILTER (WHERE k <= 3), 0) AS bikes_rolling_mean_3h, coalesce(stddev_samp(b::DOUBLE) FILTER (WHERE k <= 3), 0) AS bikes_rolling_std_3h,
         coalesce(avg(b::DOUBLE) FILTER (WHERE k <= 6), 0) AS bikes_rolling_mean_6h, coalesce(stddev_samp(b::DOUBLE) FILTER (WHERE k <= 6), 0) AS bikes_rolling_std_6h
  FROM req r LEFT JOIN h ON h.request_id = r.request_id GROUP BY r.request_id),
lw AS (SELECT * FROM weather ORDER BY "timestamp" DESC, created_at DESC, weather_id DESC LIMIT 1),
s AS (SELECT CASE WHEN lw.weather_id IS NULL THEN 20.0 ELSE coalesce(lw.temperature, 0)::DOUBLE END AS temperature,
             CASE WHEN lw.weather_id IS NULL THEN 60.0 ELSE coalesce(lw.humidity, 0)::DOUBLE END AS humidity,
             CASE WHEN lw.weather_id IS NULL THEN 5.0 ELSE coalesce(lw.wind_speed, 0)::DOUBLE END AS wind_speed,
             CASE WHEN lw.weather_id IS NULL THEN 0.0 ELSE coalesce(lw.precipitation, 0)::DOUBLE END AS precipitation
      FROM (SELECT 1) one LEFT JOIN lw ON true)
SELECT r.request_id, hour(r.t)::INT AS hour_of_day, (isodow(r.t) - 1)::INT AS day_of_week, day(r.t)::INT AS day_of_month,
       month(r.t)::INT AS month, (isodow(r.t) >= 6)::INT AS is_weekend,
       (hour(r.t) BETWEEN 9 AND 17)::INT AS is_business_hours, (hour(r.t) BETWEEN 7 AND 9)::INT AS is_morning_rush,
       (hour(r.t) BETWEEN 17 AND 19)::INT AS is_evening_rush,
       CASE WHEN r.weather_data IS NOT NULL THEN r.weather_data.temperature::DOUBLE ELSE s.temperature END AS temperature,
       CASE WHEN r.weather_data IS NOT NULL THEN r.weather_data.humidity::DOUBLE ELSE s.humidity END AS humidity,
       CASE WHEN r.weather_data IS NOT NULL THEN r.weather_data.wind_speed::DOUBLE ELSE s.wind_speed END AS wind_speed,
       CASE WHEN r.weather_data IS NOT NULL THEN r.weather_data.precipitation::DOUBLE ELSE s.precipitation END AS precipitation,
       p.bikes_lag_1h, p.bikes_lag_6h, p.bikes_lag_24h, p.docks_lag_1h, p.docks_lag_6h, p.docks_lag_24h,
       p.bikes_rolling_mean_3h, p.bikes_rolling_std_3h, p.bikes_rolling_mean_6h, p.bikes_rolling_std_6h
FROM req r JOIN pit p USING (request_id), s
