WITH c AS (SELECT weather_condition AS v, (dense_rank() OVER (ORDER BY weather_condition) - 1)::INT AS code
           FROM (SELECT DISTINCT weather_condition FROM weather WHERE weather_condition IS NOT NULL)),
l AS (SELECT location_id AS v, (dense_rank() OVER (ORDER BY location_id) - 1)::INT AS code
      FROM (SELECT DISTINCT location_id FROM weather WHERE location_id IS NOT NULL))
SELECT w.weather_id, c.code AS weather_condition_code, l.code AS location_id_code
FROM weather w LEFT JOIN c ON c.v = w.weather_condition LEFT JOIN l ON l.v = w.location_id
