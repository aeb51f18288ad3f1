WITH arch AS (
  SELECT response_id, (i - 1)::INT AS position,
         strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS "timestamp",
         hourly.temperature_2m[i] AS temperature, hourly.relative_humidity_2m[i] AS humidity,
         hourly.precipitation[i] AS precipitation, hourly.wind_speed_10m[i] / 3.6 AS wind_speed,
         hourly.weather_code[i] AS code
  FROM weather_archive,
       range(1, greatest(len(hourly.time), len(hourly.temperature_2m), len(hourly.relative_humidity_2m),
                         len(hourly.precipitation), len(hourly.wind_speed_10m), len(hourly.weather_code)) + 1) AS r(i)),
a AS (
  SELECT "timestamp", temperature, round(humidity)::INT AS humidity, wind_speed, precipitation,
         CASE code WHEN 0 THEN 'Clear' WHEN 1 THEN 'Mainly Clear' WHEN 2 THEN 'Partly Cloudy' WHEN 3 THEN 'Overcast'
         WHEN 45 THEN 'Foggy' WHEN 48 THEN 'Foggy' WHEN 51 THEN 'Light Drizzle' WHEN 53 THEN 'Moderate Drizzle'
         WHEN 55 THEN 'Dense Drizzle' WHEN 61 THEN 'Slight Rain' WHEN 63 THEN 'Moderate Rain' WHEN 65 THEN 'Heavy Rain'
         WHEN 71 THEN 'Slight Snow' WHEN 73 THEN 'Moderate Snow' WHEN 75 THEN 'Heavy Snow'
         WHEN 80 THEN 'Slight Rain Showers' WHEN 81 THEN 'Moderate Rain Showers' WHEN 82 THEN 'Violent Rain Showers'
         WHEN 95 THEN 'Thunderstorm' WHEN 96 THEN 'Thunderstorm with Hail' WHEN 99 THEN 'Thunderstorm with Heavy Hail'
         ELSE 'Unknown' END AS weather_condition
  FROM arch WHERE "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "timestamp" ORDER BY response_id) = 1),
s AS (
  SELECT "timestamp", temperature::DOUBLE AS temperature, humidity, wind_speed::DOUBLE AS wind_speed,
         precipitation::DOUBLE AS precipitation, weather_condition, feels_like::DOUBLE AS feels_like, pressure, visibility
  FROM weather QUALIFY row_number() OVER (PARTITION BY "timestamp" ORDER BY created_at, weather_id) = 1)
SELECT coalesce(s."timestamp", a."timestamp") AS "timestamp",
       CASE WHEN a."timestamp" IS NOT NULL THEN a.temperature ELSE s.temperature END AS temperature,
       CASE WHEN a."timestamp" IS NOT NULL THEN a.humidity ELSE s.humidity END AS humidity,
       CASE WHEN a."timestamp" IS NOT NULL THEN a.wind_speed ELSE s.wind_speed END AS wind_speed,
       CASE WHEN a."timestamp" IS NOT NULL THEN a.precipitation ELSE s.precipitation END AS precipitation,
       CASE WHEN a."timestamp" IS NOT NULL THEN a.weather_condition ELSE s.weather_condition END AS weather_condition,
       s.feels_like, s.pressure, s.visibility
FROM s FULL OUTER JOIN a ON s."timestamp" = a."timestamp"
