WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1)
SELECT station_id, "timestamp",
       bikes_available - lag(bikes_available, 1) OVER w AS bikes_available_change_1h,
       100.0 * (bikes_available - lag(bikes_available, 1) OVER w) / (lag(bikes_available, 1) OVER w + 1) AS bikes_available_pct_change_1h,
       bikes_available - lag(bikes_available, 24) OVER w AS bikes_available_change_24h,
       100.0 * (bikes_available - lag(bikes_available, 24) OVER w) / (lag(bikes_available, 24) OVER w + 1) AS bikes_available_pct_change_24h
FROM snap WINDOW w AS (PARTITION BY station_id ORDER BY "timestamp")
