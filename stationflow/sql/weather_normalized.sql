SELECT weather_id,
       CASE WHEN temperature IS NULL THEN NULL ELSE least(greatest((temperature::DOUBLE + 20) / 60, 0), 1) END AS temperature_normalized,
       CASE WHEN feels_like IS NULL THEN NULL ELSE least(greatest((feels_like::DOUBLE + 20) / 60, 0), 1) END AS feels_like_normalized,
       humidity::DOUBLE / 100 AS humidity_normalized,
       CASE WHEN visibility IS NULL THEN NULL ELSE least(greatest(visibility::DOUBLE / 10000, 0), 1) END AS visibility_normalized,
       CASE WHEN pressure IS NULL THEN NULL ELSE least(greatest((pressure::DOUBLE - 980) / 60, 0), 1) END AS pressure_normalized,
       temperature::DOUBLE - feels_like::DOUBLE AS temp_feels_diff
FROM weather
