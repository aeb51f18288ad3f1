WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1)
SELECT station_id, "timestamp",
       max(bikes_available) OVER w3 - min(bikes_available) OVER w3 AS bikes_available_rolling_range_3h,
       stddev_samp(bikes_available::DOUBLE) OVER w3 / (avg(bikes_available::DOUBLE) OVER w3 + 1) AS bikes_available_rolling_cv_3h,
       max(bikes_available) OVER w24 - min(bikes_available) OVER w24 AS bikes_available_rolling_range_24h,
       stddev_samp(bikes_available::DOUBLE) OVER w24 / (avg(bikes_available::DOUBLE) OVER w24 + 1) AS bikes_available_rolling_cv_24h
FROM snap WINDOW w3 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), w6 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN 5 PRECEDING AND CURRENT ROW), w12 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN 11 PRECEDING AND CURRENT ROW), w24 AS (PARTITION BY station_id ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
