WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
wh AS (
  SELECT date_trunc('hour', "timestamp") AS hour, temperature::DOUBLE AS temperature,
         humidity::DOUBLE AS humidity, wind_speed::DOUBLE AS wind_speed, precipitation::DOUBLE AS precipitation
  FROM weather
  QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', "timestamp") ORDER BY "timestamp", created_at, weather_id) = 1)
SELECT s.station_id, s."timestamp", wh.temperature, wh.humidity, wh.wind_speed, wh.precipitation
FROM snap s LEFT JOIN wh ON wh.hour = date_trunc('hour', s."timestamp")
