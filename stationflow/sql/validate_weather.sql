WITH vw AS (
  SELECT file_name, landed_at AS check_time,
         CASE WHEN weather[1].main IS NULL OR trim(weather[1].main) = '' THEN 'failed'
              WHEN main.temp IS NOT NULL AND (main.temp < -20 OR main.temp > 45) THEN 'warning'
              ELSE 'passed' END AS status
  FROM weather_feed)
SELECT * FROM vw
