WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
l AS (
  SELECT station_id, "timestamp",
         lag(bikes_available, 1) OVER w AS l1, lag(bikes_available, 3) OVER w AS l3, lag(bikes_available, 6) OVER w AS l6,
         lag(bikes_available, 12) OVER w AS l12, lag(bikes_available, 24) OVER w AS l24, lag(bikes_available, 48) OVER w AS l48,
         lag(bikes_available, 168) OVER w AS l168
  FROM snap WINDOW w AS (PARTITION BY station_id ORDER BY "timestamp"))
SELECT station_id, "timestamp",
       last_value(l1 IGNORE NULLS) OVER f AS bikes_available_lag_1h, last_value(l3 IGNORE NULLS) OVER f AS bikes_available_lag_3h,
       last_value(l6 IGNORE NULLS) OVER f AS bikes_available_lag_6h, last_value(l12 IGNORE NULLS) OVER f AS bikes_available_lag_12h,
       last_value(l24 IGNORE NULLS) OVER f AS bikes_available_lag_24h, last_value(l48 IGNORE NULLS) OVER f AS bikes_available_lag_48h,
       last_value(l168 IGNORE NULLS) OVER f AS bikes_available_lag_168h
FROM l WINDOW f AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
