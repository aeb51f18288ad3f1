WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
wh AS (
  SELECT date_trunc('hour', "timestamp") AS hour, temperature::DOUBLE AS temperature, humidity::DOUBLE AS humidity,
         wind_speed::DOUBLE AS wind_speed, precipitation::DOUBLE AS precipitation
  FROM weather
  QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', "timestamp") ORDER BY "timestamp", created_at, weather_id) = 1),
raw AS (
  SELECT s.station_id, s."timestamp", hour(s."timestamp")::INT AS hour_of_day, (isodow(s."timestamp") - 1)::INT AS day_of_week,
         day(s."timestamp")::INT AS day_of_month, month(s."timestamp")::INT AS month,
         (isodow(s."timestamp") >= 6)::INT AS is_weekend,
         (hour(s."timestamp") BETWEEN 9 AND 17)::INT AS is_business_hours,
         (hour(s."timestamp") BETWEEN 7 AND 9)::INT AS is_morning_rush,
         (hour(s."timestamp") BETWEEN 17 AND 19)::INT AS is_evening_rush,
         wh.temperature, wh.humidity, wh.wind_speed, wh.precipitation, s.bikes_available, s.docks_available,
         lag(s.bikes_available, 1) OVER w AS bikes_lag_1h, lag(s.bikes_available, 6) OVER w AS bikes_lag_6h,
         lag(s.bikes_available, 24) OVER w AS bikes_lag_24h, lag(s.docks_available, 1) OVER w AS docks_lag_1h,
         lag(s.docks_available, 6) OVER w AS docks_lag_6h, lag(s.docks_available, 24) OVER w AS docks_lag_24h,
         avg(s.bikes_available::DOUBLE) OVER w3 AS bikes_rolling_mean_3h, stddev_samp(s.bikes_available::DOUBLE) OVER w3 AS bikes_rolling_std_3h,
         avg(s.bikes_available::DOUBLE) OVER w6 AS bikes_rolling_mean_6h, stddev_samp(s.bikes_available::DOUBLE) OVER w6 AS bikes_rolling_std_6h
  FROM snap s LEFT JOIN wh ON wh.hour = date_trunc('hour', s."timestamp")
  WINDOW w AS (PARTITION BY s.station_id ORDER BY s."timestamp"),
         w3 AS (PARTITION BY s.station_id ORDER BY s."timestamp" ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w6 AS (PARTITION BY s.station_id ORDER BY s."timestamp" ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)),
med AS (SELECT quantile_cont(temperature, 0.5) AS t, quantile_cont(humidity, 0.5) AS h,
               quantile_cont(wind_speed, 0.5) AS w, quantile_cont(precipitation, 0.5) AS p FROM raw),
core AS (
  SELECT station_id, "timestamp", hour_of_day, day_of_week, day_of_month, month, is_weekend, is_business_hours,
         is_morning_rush, is_evening_rush,
         coalesce(temperature, med.t, 0) AS temperature, coalesce(humidity, med.h, 0) AS humidity,
         coalesce(wind_speed, med.w, 0) AS wind_speed, coalesce(precipitation, med.p, 0) AS precipitation,
         bikes_available, docks_available,
         coalesce(bikes_lag_1h, 0)::DOUBLE AS bikes_lag_1h, coalesce(bikes_lag_6h, 0)::DOUBLE AS bikes_lag_6h,
         coalesce(bikes_lag_24h, 0)::DOUBLE AS bikes_lag_24h, coalesce(docks_lag_1h, 0)::DOUBLE AS docks_lag_1h,
         coalesce(docks_lag_6h, 0)::DOUBLE AS docks_lag_6h, coalesce(docks_lag_24h, 0)::DOUBLE AS docks_lag_24h,
         coalesce(bikes_rolling_mean_3h, 0) AS bikes_rolling_mean_3h, coalesce(bikes_rolling_std_3h, 0) AS bikes_rolling_std_3h,
         coalesce(bikes_rolling_mean_6h, 0) AS bikes_rolling_mean_6h, coalesce(bikes_rolling_std_6h, 0) AS bikes_rolling_std_6h
  FROM raw, med)
SELECT * FROM core
WHERE (station_id, "timestamp") NOT IN (SELECT (station_id, "timestamp") FROM features WHERE feature_version = 'v1.0')
