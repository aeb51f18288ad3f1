SELECT "timestamp", temperature::DOUBLE AS temperature, feels_like::DOUBLE AS feels_like, humidity,
       wind_speed::DOUBLE AS wind_speed, coalesce(precipitation, 0)::DOUBLE AS precipitation,
       weather_condition, pressure, visibility
FROM weather ORDER BY "timestamp" DESC, created_at DESC, weather_id DESC LIMIT 1
