WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
wh AS (
  SELECT date_trunc('hour', "timestamp") AS hour, temperature::DOUBLE AS t, precipitation::DOUBLE AS p
  FROM weather
  QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', "timestamp") ORDER BY "timestamp", created_at, weather_id) = 1),
j AS (SELECT s.bikes_available, wh.t, wh.p FROM snap s LEFT JOIN wh ON wh.hour = date_trunc('hour', s."timestamp"))
SELECT CASE WHEN t <= 0 THEN 'freezing' WHEN t <= 10 THEN 'cold' WHEN t <= 20 THEN 'mild'
            WHEN t <= 30 THEN 'warm' WHEN t > 30 THEN 'hot' END AS temp_category,
       CASE WHEN p > 0 AND p <= 0.1 THEN 'none' WHEN p > 0.1 AND p <= 2.5 THEN 'light'
            WHEN p > 2.5 AND p <= 10 THEN 'moderate' WHEN p > 10 THEN 'heavy' END AS rain_intensity,
       count(*) AS n_snapshots, avg(bikes_available)::DOUBLE AS avg_bikes_available
FROM j GROUP BY 1, 2
