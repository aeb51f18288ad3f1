WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1)
SELECT station_id, "timestamp",
       avg(bikes_available::DOUBLE) OVER w3 AS bikes_available_rolling_mean_3h,
       stddev_samp(bikes_available::DOUBLE) OVER w3 AS bikes_available_rolling_std_3h,
       min(bikes_available) OVER w3 AS bikes_available_rolling_min_3h,
       max(bikes_available) OVER w3 AS bikes_available_rolling_max_3h,
       avg(bikes_available::DOUBLE) OVER w6 AS bikes_available_rolling_mean_6h,
       stddev_samp(bikes_available::DOUBLE) OVER w6 AS bikes_available_rolling_std_6h,
       min(bikes_available) OVER w6 AS bikes_available_rolling_min_6h,
       max(bikes_available) OVER w6 AS bikes_available_rolling_max_6h,
       avg(bikes_available::DOUBLE) OVER w12 AS bikes_available_rolling_mean_12h,
       stddev_samp(bikes_available::DOUBLE) OVER w12 AS bikes_available_rolling_std_12h,
       min(bikes_available) OVER w12 AS bikes_available_rolling_min_12h,
       max(bikes_available) OVER w12 AS bikes_available_rolling_max_12h,
       avg(bikes_available::DOUBLE) OVER w24 AS bikes_available_rolling_mean_24h,
       stddev_samp(bikes_available::DOUBLE) OVER w24 AS bikes_available_rolling_std_24h,
       min(bikes_available) OVER w24 AS bikes_available_rolling_min_24h,
       max(bikes_available) OVER w24 AS bikes_available_rolling_max_24h
FROM snap WINDOW w3 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), w6 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN 5 PRECEDING AND CURRENT ROW), w12 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN 11 PRECEDING AND CURRENT ROW), w24 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
