WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
wh AS (
  SELECT date_trunc('hour', "timestamp") AS hour, temperature::DOUBLE AS temperature, humidity::DOUBLE AS humidity,
         wind_speed::DOUBLE AS wind_speed, precipitation::DOUBLE AS precipitation
  FROM weather
  QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', "timestamp") ORDER BY "timestamp", created_at, weather_id) = 1),
raw AS (
  SELECT s.station_id, s."timestamp", wh.temperature, wh.humidity, wh.wind_speed, wh.precipitation, s.bikes_available,
         lag(s.bikes_available, 1) OVER w AS bikes_lag_1h, lag(s.bikes_available, 6) OVER w AS bikes_lag_6h,
         lag(s.bikes_available, 24) OVER w AS bikes_lag_24h, lag(s.docks_available, 1) OVER w AS docks_lag_1h,
         lag(s.docks_available, 6) OVER w AS docks_lag_6h, lag(s.docks_available, 24) OVER w AS docks_lag_24h,
         avg(s.bikes_available::DOUBLE) OVER w3 AS bikes_rolling_mean_3h, stddev_samp(s.bikes_available::DOUBLE) OVER w3 AS bikes_rolling_std_3h,
         avg(s.bikes_available::DOUBLE) OVER w6 AS bikes_rolling_mean_6h, stddev_samp(s.bikes_available::DOUBLE) OVER w6 AS bikes_rolling_std_6h
  FROM snap s LEFT JOIN wh ON wh.hour = date_trunc('hour', s."timestamp")
  WINDOW w AS (PARTITION BY s.station_id ORDER BY s."timestamp"),
         w3 AS (PARTITION BY s.station_id ORDER BY s."timestamp" ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w6 AS (PARTITION BY s.station_id ORDER BY s."timestamp" ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)),
ff AS (
  SELECT station_id, "timestamp", temperature, humidity, wind_speed, precipitation, bikes_available,
         last_value(bikes_lag_1h IGNORE NULLS) OVER f AS bikes_lag_1h, last_value(bikes_lag_6h IGNORE NULLS) OVER f AS bikes_lag_6h,
         last_value(bikes_lag_24h IGNORE NULLS) OVER f AS bikes_lag_24h, last_value(docks_lag_1h IGNORE NULLS) OVER f AS docks_lag_1h,
         last_value(docks_lag_6h IGNORE NULLS) OVER f AS docks_lag_6h, last_value(docks_lag_24h IGNORE NULLS) OVER f AS docks_lag_24h,
         last_value(bikes_rolling_mean_3h IGNORE NULLS) OVER f AS bikes_rolling_mean_3h,
         last_value(bikes_rolling_std_3h IGNORE NULLS) OVER f AS bikes_rolling_std_3h,
         last_value(bikes_rolling_mean_6h IGNORE NULLS) OVER f AS bikes_rolling_mean_6h,
         last_value(bikes_rolling_std_6h IGNORE NULLS) OVER f AS bikes_rolling_std_6h
  FROM raw WINDOW f AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
med AS (SELECT quantile_cont(temperature, 0.5) AS temperature, quantile_cont(humidity, 0.5) AS humidity,
               quantile_cont(wind_speed, 0.5) AS wind_speed, quantile_cont(precipitation, 0.5) AS precipitation,
               quantile_cont(bikes_lag_1h, 0.5) AS bikes_lag_1h, quantile_cont(bikes_lag_6h, 0.5) AS bikes_lag_6h,
               quantile_cont(bikes_lag_24h, 0.5) AS bikes_lag_24h, quantile_cont(docks_lag_1h, 0.5) AS docks_lag_1h,
               quantile_cont(docks_lag_6h, 0.5) AS docks_lag_6h, quantile_cont(docks_lag_24h, 0.5) AS docks_lag_24h,
               quantile_cont(bikes_rolling_mean_3h, 0.5) AS bikes_rolling_mean_3h, quantile_cont(bikes_rolling_std_3h, 0.5) AS bikes_rolling_std_3h,
               quantile_cont(bikes_rolling_mean_6h, 0.5) AS bikes_rolling_mean_6h, quantile_cont(bikes_rolling_std_6h, 0.5) AS bikes_rolling_std_6h
        FROM ff)
SELECT ff.station_id, ff."timestamp",
       coalesce(ff.temperature, med.temperature) AS temperature, coalesce(ff.humidity, med.humidity) AS humidity,
       coalesce(ff.wind_speed, med.wind_speed) AS wind_speed, coalesce(ff.precipitation, med.precipitation) AS precipitation,
       coalesce(ff.bikes_lag_1h, med.bikes_lag_1h)::DOUBLE AS bikes_lag_1h, coalesce(ff.bikes_lag_6h, med.bikes_lag_6h)::DOUBLE AS bikes_lag_6h,
       coalesce(ff.bikes_lag_24h, med.bikes_lag_24h)::DOUBLE AS bikes_lag_24h, coalesce(ff.docks_lag_1h, med.docks_lag_1h)::DOUBLE AS docks_lag_1h,
       coalesce(ff.docks_lag_6h, med.docks_lag_6h)::DOUBLE AS docks_lag_6h, coalesce(ff.docks_lag_24h, med.docks_lag_24h)::DOUBLE AS docks_lag_24h,
       coalesce(ff.bikes_rolling_mean_3h, med.bikes_rolling_mean_3h) AS bikes_rolling_mean_3h,
       coalesce(ff.bikes_rolling_std_3h, med.bikes_rolling_std_3h) AS bikes_rolling_std_3h,
       coalesce(ff.bikes_rolling_mean_6h, med.bikes_rolling_mean_6h) AS bikes_rolling_mean_6h,
       coalesce(ff.bikes_rolling_std_6h, med.bikes_rolling_std_6h) AS bikes_rolling_std_6h,
       ff.bikes_available
FROM ff, med WHERE ff.bikes_available IS NOT NULL
