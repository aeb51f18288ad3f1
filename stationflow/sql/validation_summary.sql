WITH e AS (SELECT file_name, unnest(data.stations) AS s FROM station_info_feed),
sa AS (
  SELECT f.file_name,
         count(*) FILTER (WHERE e.s IS NOT NULL AND (e.s.station_id IS NULL OR e.s.name IS NULL OR e.s.lat IS NULL OR e.s.lon IS NULL OR e.s.capacity IS NULL))
         + count(*) FILTER (WHERE e.s.lat < -90 OR e.s.lat > 90) + count(*) FILTER (WHERE e.s.lon < -180 OR e.s.lon > 180)
         + count(*) FILTER (WHERE e.s.capacity <= 0) AS bad_sum,
         max(CASE WHEN e.s IS NOT NULL AND (e.s.station_id IS NULL OR e.s.name IS NULL OR e.s.lat IS NULL OR e.s.lon IS NULL OR e.s.capacity IS NULL) THEN 1 ELSE 0 END)
         + max(CASE WHEN e.s.lat < -90 OR e.s.lat > 90 THEN 1 ELSE 0 END) + max(CASE WHEN e.s.lon < -180 OR e.s.lon > 180 THEN 1 ELSE 0 END)
         + max(CASE WHEN e.s.capacity <= 0 THEN 1 ELSE 0 END)
         + CASE WHEN count(e.s.station_id) - count(DISTINCT e.s.station_id) > 0 THEN 1 ELSE 0 END AS failed_checks
  FROM station_info_feed f LEFT JOIN e ON e.file_name = f.file_name GROUP BY f.file_name),
t AS (SELECT file_name, unnest(data.stations) AS s FROM status_feed),
ta AS (
  SELECT f.file_name,
         CASE WHEN count(*) FILTER (WHERE t.s.num_bikes_available < 0) > 0 THEN 1 ELSE 0 END
         + CASE WHEN count(*) FILTER (WHERE t.s.num_docks_available < 0) > 0 THEN 1 ELSE 0 END
         + CASE WHEN count(*) FILTER (WHERE t.s IS NOT NULL AND t.s.station_id IS NULL) > 0 THEN 1 ELSE 0 END AS failed_checks,
         CASE WHEN count(t.s) > 0 AND (any_value(coalesce(make_timestamp(f.last_updated * 1000000), date_trunc('second', f.landed_at))) < any_value(f.landed_at) - INTERVAL 1 HOUR
                                       OR any_value(coalesce(make_timestamp(f.last_updated * 1000000), date_trunc('second', f.landed_at))) > any_value(f.landed_at) + INTERVAL 5 MINUTE)
              THEN 1 ELSE 0 END AS warnings
  FROM status_feed f LEFT JOIN t ON t.file_name = f.file_name GROUP BY f.file_name),
runs AS (SELECT 'stations' AS suite, failed_checks, 0 AS warnings FROM sa UNION ALL SELECT 'status', failed_checks, warnings FROM ta)
SELECT suite, count(*) AS total_runs, count(*) FILTER (WHERE failed_checks = 0) AS passed_runs,
       count(*) FILTER (WHERE failed_checks > 0) AS failed_runs, sum(warnings)::BIGINT AS warning_checks,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count(*) FILTER (WHERE failed_checks = 0) / count(*) END AS pass_rate
FROM runs GROUP BY suite
