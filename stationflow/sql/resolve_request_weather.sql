WITH lw AS (SELECT * FROM weather ORDER BY "timestamp" DESC, created_at DESC, weather_id DESC LIMIT 1),
one AS (SELECT 1 AS k),
s AS (
  SELECT CASE WHEN lw.weather_id IS NULL THEN 'default' ELSE 'stored' END AS src,
         CASE WHEN lw.weather_id IS NULL THEN 20.0 ELSE coalesce(lw.temperature, 0)::DOUBLE END AS temperature,
         CASE WHEN lw.weather_id IS NULL THEN 20.0 ELSE coalesce(lw.feels_like, 0)::DOUBLE END AS feels_like,
         CASE WHEN lw.weather_id IS NULL THEN 60 ELSE coalesce(lw.humidity, 0) END AS humidity,
         CASE WHEN lw.weather_id IS NULL THEN 5.0 ELSE coalesce(lw.wind_speed, 0)::DOUBLE END AS wind_speed,
         CASE WHEN lw.weather_id IS NULL THEN 0.0 ELSE coalesce(lw.precipitation, 0)::DOUBLE END AS precipitation,
         CASE WHEN lw.weather_id IS NULL THEN 'Clear' ELSE lw.weather_condition END AS weather_condition,
         CASE WHEN lw.weather_id IS NULL THEN 10000 ELSE coalesce(lw.visibility, 0) END AS visibility,
         CASE WHEN lw.weather_id IS NULL THEN 1013 ELSE coalesce(lw.pressure, 0) END AS pressure
  FROM one LEFT JOIN lw ON true)
SELECT r.request_id,
       CASE WHEN r.weather_data IS NOT NULL THEN 'request' ELSE s.src END AS source,
       CASE WHEN r.weather_data IS NOT NULL THEN r.weather_data.temperature ELSE s.temperature END AS temperature,
       CASE WHEN r.weather_data IS NOT NULL THEN r.weather_data.feels_like ELSE s.feels_like END AS feels_like,
       CASE WHEN r.weather_data IS NOT NULL THEN r.weather_data.humidity ELSE s.humidity END AS humidity,
       CASE WHEN r.weather_data IS NOT NULL THEN r.weather_data.wind_speed ELSE s.wind_speed END AS wind_speed,
       CASE WHEN r.weather_data IS NOT NULL THEN r.weather_data.precipitation ELSE s.precipitation END AS precipitation,
       CASE WHEN r.weather_data IS NOT NULL THEN r.weather_data.weather_condition ELSE s.weather_condition END AS weather_condition,
       CASE WHEN r.weather_data IS NOT NULL THEN r.weather_data.visibility ELSE s.visibility END AS visibility,
       CASE WHEN r.weather_data IS NOT NULL THEN r.weather_data.pressure ELSE s.pressure END AS pressure
FROM forecast_requests r, s
