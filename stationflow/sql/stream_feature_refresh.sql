WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1)
SELECT station_id, "timestamp",
       lag(bikes_available, 1) OVER w AS bikes_lag_1h, lag(bikes_available, 6) OVER w AS bikes_lag_6h,
       lag(bikes_available, 24) OVER w AS bikes_lag_24h, lag(docks_available, 1) OVER w AS docks_lag_1h,
       lag(docks_available, 6) OVER w AS docks_lag_6h, lag(docks_available, 24) OVER w AS docks_lag_24h,
       avg(bikes_available::DOUBLE) OVER w3 AS bikes_rolling_mean_3h, stddev_samp(bikes_available::DOUBLE) OVER w3 AS bikes_rolling_std_3h,
       avg(bikes_available::DOUBLE) OVER w6 AS bikes_rolling_mean_6h, stddev_samp(bikes_available::DOUBLE) OVER w6 AS bikes_rolling_std_6h
FROM snap
WINDOW w AS (PARTITION BY station_id ORDER BY "timestamp"),
       w3 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w6 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
