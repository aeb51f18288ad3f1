WITH e AS (SELECT file_name, unnest(data.stations) AS s FROM status_feed),
agg AS (
  SELECT f.file_name, count(e.s) AS n_total,
         count(*) FILTER (WHERE e.s.num_bikes_available < 0) AS bikes_non_negative,
         count(*) FILTER (WHERE e.s.num_docks_available < 0) AS docks_non_negative,
         count(*) FILTER (WHERE e.s IS NOT NULL AND e.s.station_id IS NULL) AS station_id_not_null,
         any_value(coalesce(make_timestamp(f.last_updated * 1000000), date_trunc('second', f.landed_at))) AS t,
         any_value(f.landed_at) AS landed_at
  FROM status_feed f LEFT JOIN e ON e.file_name = f.file_name GROUP BY f.file_name),
l AS (
  SELECT file_name, n_total,
         unnest(['required_columns', 'bikes_non_negative', 'docks_non_negative', 'station_id_not_null', 'timestamp_recent']) AS "check",
         unnest([0, bikes_non_negative, docks_non_negative, station_id_not_null,
                 CASE WHEN t < landed_at - INTERVAL 1 HOUR OR t > landed_at + INTERVAL 5 MINUTE THEN n_total ELSE 0 END]) AS n_failed
  FROM agg)
SELECT file_name AS dataset, "check",
       CASE WHEN n_failed = 0 THEN 'passed' WHEN "check" = 'timestamp_recent' THEN 'warning' ELSE 'failed' END AS status,
       n_failed::BIGINT AS n_failed, n_total::BIGINT AS n_total
FROM l
