WITH rec AS (
  SELECT s.file_name, s.landed_at AS check_time,
         coalesce((SELECT coalesce(len(i.data.stations), 0) FROM station_info_feed i WHERE i.landed_at <= s.landed_at
                   ORDER BY i.landed_at DESC, i.file_name DESC LIMIT 1), 0)::BIGINT AS n_stations,
         coalesce(len(s.data.stations), 0)::BIGINT AS n_statuses
  FROM status_feed s),
recs AS (SELECT *, CASE WHEN n_stations = 0 OR n_statuses = 0 THEN 'failed' WHEN n_stations <> n_statuses THEN 'warning'
                      ELSE 'passed' END AS status FROM rec),
vw AS (
  SELECT file_name, landed_at AS check_time,
         CASE WHEN weather[1].main IS NULL OR trim(weather[1].main) = '' THEN 'failed'
              WHEN main.temp IS NOT NULL AND (main.temp < -20 OR main.temp > 45) THEN 'warning'
              ELSE 'passed' END AS status
  FROM weather_feed),
audit AS (SELECT check_time, status FROM recs UNION ALL SELECT check_time, status FROM vw),
w AS (SELECT * FROM audit WHERE check_time > (SELECT max(check_time) FROM audit) - INTERVAL 24 HOUR
                            AND check_time <= (SELECT max(check_time) FROM audit))
SELECT count(*) AS total_checks, count(*) FILTER (WHERE status = 'passed') AS passed,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE status = 'passed') / count(*) END AS pass_rate
FROM w
