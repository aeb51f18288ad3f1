WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
req AS (SELECT request_id, station_id, coalesce("timestamp", submitted_at + INTERVAL 1 HOUR) AS t FROM forecast_requests),
h AS (
  SELECT r.request_id, r.station_id, r.t, s.bikes_available AS b, s.docks_available AS d,
         row_number() OVER (PARTITION BY r.request_id ORDER BY s."timestamp" DESC) AS k
  FROM req r JOIN snap s ON s.station_id = r.station_id AND s."timestamp" >= r.t - INTERVAL 168 HOUR AND s."timestamp" < r.t),
pit AS (
  SELECT r.request_id, r.station_id, r.t AS request_time,
         max(b) FILTER (WHERE k = 1) AS bikes_lag_1h, max(b) FILTER (WHERE k = 6) AS bikes_lag_6h,
         max(b) FILTER (WHERE k = 24) AS bikes_lag_24h, max(d) FILTER (WHERE k = 1) AS docks_lag_1h,
         max(d) FILTER (WHERE k = 6) AS docks_lag_6h, max(d) FILTER (WHERE k = 24) AS docks_lag_24h,
         avg(b::DOUBLE) FILTER (WHERE k <= 3) AS bikes_rolling_mean_3h, stddev_samp(b::DOUBLE) FILTER (WHERE k <= 3) AS bikes_rolling_std_3h,
         avg(b::DOUBLE) FILTER (WHERE k <= 6) AS bikes_rolling_mean_6h, stddev_samp(b::DOUBLE) FILTER (WHERE k <= 6) AS bikes_rolling_std_6h
  FROM req r LEFT JOIN h ON h.request_id = r.request_id
  GROUP BY r.request_id, r.station_id, r.t)
SELECT * FROM pit
