WITH p AS (
  SELECT make_timestamp(dt * 1000000) AS "timestamp", coalesce(name, 'NYC') AS location_id,
         coord.lat AS latitude, coord.lon AS longitude,
         coalesce(main.temp, 0)::DOUBLE AS temperature, coalesce(main.feels_like, 0)::DOUBLE AS feels_like,
         coalesce(main.humidity, 0) AS humidity, coalesce(wind.speed, 0)::DOUBLE AS wind_speed,
         coalesce(rain."1h", 0)::DOUBLE AS precipitation, coalesce(weather[1].main, 'Unknown') AS weather_condition,
         coalesce(weather[1].description, '') AS weather_description, coalesce(main.pressure, 0) AS pressure, visibility
  FROM weather_feed WHERE dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY make_timestamp(dt * 1000000) ORDER BY landed_at, file_name) = 1)
SELECT * FROM p WHERE "timestamp" NOT IN (SELECT "timestamp" FROM weather)
