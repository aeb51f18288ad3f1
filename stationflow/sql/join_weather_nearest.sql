WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
w AS (
  SELECT "timestamp" AS weather_timestamp, temperature::DOUBLE AS temperature, humidity::DOUBLE AS humidity,
         wind_speed::DOUBLE AS wind_speed, precipitation::DOUBLE AS precipitation
  FROM weather QUALIFY row_number() OVER (PARTITION BY "timestamp" ORDER BY created_at, weather_id) = 1),
c AS (
  SELECT s.station_id, s."timestamp", w.*
  FROM snap s LEFT JOIN w ON true
  QUALIFY row_number() OVER (PARTITION BY s.station_id, s."timestamp"
                             ORDER BY abs(epoch_us(w.weather_timestamp) - epoch_us(s."timestamp")),
                                      w.weather_timestamp) = 1)
SELECT station_id, "timestamp", weather_timestamp, temperature, humidity, wind_speed, precipitation FROM c
