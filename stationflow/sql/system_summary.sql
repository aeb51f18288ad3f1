WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
latest AS (SELECT * FROM snap QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY "timestamp" DESC) = 1),
j AS (SELECT l.*, s.capacity, s.latitude, s.longitude FROM latest l JOIN stations s ON s.station_id = l.station_id)
SELECT count(*) AS station_count, sum(capacity)::BIGINT AS total_capacity,
       sum(bikes_available)::BIGINT AS total_bikes, sum(docks_available)::BIGINT AS total_docks,
       CASE WHEN sum(bikes_available) + sum(docks_available) = 0 THEN NULL
            ELSE sum(bikes_available)::DOUBLE / (sum(bikes_available) + sum(docks_available)) END
         AS system_utilization,
       avg(bikes_available)::DOUBLE AS mean_bikes, avg(docks_available)::DOUBLE AS mean_docks,
       quantile_cont(capacity::DOUBLE, 0.5) AS median_capacity,
       min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM j
