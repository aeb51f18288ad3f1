WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1)
SELECT station_id, "timestamp",
       lag(bikes_available, 1) OVER w AS bikes_available_lag_1h, lag(bikes_available, 3) OVER w AS bikes_available_lag_3h,
       lag(bikes_available, 6) OVER w AS bikes_available_lag_6h, lag(bikes_available, 12) OVER w AS bikes_available_lag_12h,
       lag(bikes_available, 24) OVER w AS bikes_available_lag_24h, lag(bikes_available, 48) OVER w AS bikes_available_lag_48h,
       lag(bikes_available, 168) OVER w AS bikes_available_lag_168h
FROM snap WINDOW w AS (PARTITION BY station_id ORDER BY "timestamp")
