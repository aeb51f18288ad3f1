WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1)
SELECT station_id, "timestamp",
       quantile_cont(bikes_available::DOUBLE, 0.5) OVER w3 AS bikes_available_rolling_median_3h,
       quantile_cont(bikes_available::DOUBLE, 0.5) OVER w6 AS bikes_available_rolling_median_6h,
       quantile_cont(bikes_available::DOUBLE, 0.5) OVER w12 AS bikes_available_rolling_median_12h,
       quantile_cont(bikes_available::DOUBLE, 0.5) OVER w24 AS bikes_available_rolling_median_24h
FROM snap WINDOW w3 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), w6 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN 5 PRECEDING AND CURRENT ROW), w12 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN 11 PRECEDING AND CURRENT ROW), w24 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
