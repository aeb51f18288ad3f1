WITH e AS (
  SELECT request_id,
         list_filter([
           CASE WHEN station_id = '' THEN 'station_id_empty' END,
           CASE WHEN weather_data.temperature < -50 OR weather_data.temperature > 60 THEN 'temperature_range' END,
           CASE WHEN weather_data.humidity < 0 OR weather_data.humidity > 100 THEN 'humidity_range' END,
           CASE WHEN weather_data.wind_speed < 0 THEN 'wind_speed_negative' END,
           CASE WHEN weather_data.precipitation < 0 THEN 'precipitation_negative' END,
           CASE WHEN weather_data.visibility < 0 THEN 'visibility_negative' END,
           CASE WHEN weather_data.pressure < 800 OR weather_data.pressure > 1100 THEN 'pressure_range' END,
           CASE WHEN horizon_hours < 1 OR horizon_hours > 168 THEN 'horizon_range' END], lambda x: x IS NOT NULL) AS errors
  FROM forecast_requests)
SELECT request_id, errors, len(errors) = 0 AS is_valid FROM e
