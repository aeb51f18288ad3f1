WITH rec AS (
  SELECT s.file_name, s.landed_at AS check_time,
         coalesce((SELECT coalesce(len(i.data.stations), 0) FROM station_info_feed i WHERE i.landed_at <= s.landed_at
                   ORDER BY i.landed_at DESC, i.file_name DESC LIMIT 1), 0)::BIGINT AS n_stations,
         coalesce(len(s.data.stations), 0)::BIGINT AS n_statuses
  FROM status_feed s),
recs AS (SELECT *, CASE WHEN n_stations = 0 OR n_statuses = 0 THEN 'failed' WHEN n_stations <> n_statuses THEN 'warning'
                      ELSE 'passed' END AS status FROM rec)
SELECT * FROM recs
