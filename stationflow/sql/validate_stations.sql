WITH e AS (SELECT file_name, unnest(data.stations) AS s FROM station_info_feed),
agg AS (
  SELECT f.file_name, count(e.s) AS n_total,
         count(*) FILTER (WHERE e.s IS NOT NULL AND (e.s.station_id IS NULL OR e.s.name IS NULL OR e.s.lat IS NULL OR e.s.lon IS NULL OR e.s.capacity IS NULL)) AS no_nulls,
         count(*) FILTER (WHERE e.s.lat < -90 OR e.s.lat > 90) AS latitude_range,
         count(*) FILTER (WHERE e.s.lon < -180 OR e.s.lon > 180) AS longitude_range,
         count(*) FILTER (WHERE e.s.capacity <= 0) AS capacity_positive,
         count(e.s.station_id) - count(DISTINCT e.s.station_id) AS unique_ids
  FROM station_info_feed f LEFT JOIN e ON e.file_name = f.file_name GROUP BY f.file_name),
l AS (
  SELECT file_name, n_total, unnest(['required_columns', 'no_nulls', 'latitude_range', 'longitude_range', 'capacity_positive', 'unique_ids']) AS "check",
         unnest([0, no_nulls, latitude_range, longitude_range, capacity_positive, unique_ids]) AS n_failed
  FROM agg)
SELECT file_name AS dataset, "check", CASE WHEN n_failed = 0 THEN 'passed' ELSE 'failed' END AS status,
       n_failed::BIGINT AS n_failed, n_total::BIGINT AS n_total
FROM l
