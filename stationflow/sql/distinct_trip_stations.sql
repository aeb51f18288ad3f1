WITH rides AS (
  SELECT ride_id, rideable_type,
         coalesce(try_strptime(started_at, '%Y-%m-%d %H:%M:%S.%g'), try_strptime(started_at, '%Y-%m-%d %H:%M:%S')) AS started_at,
         coalesce(try_strptime(ended_at, '%Y-%m-%d %H:%M:%S.%g'), try_strptime(ended_at, '%Y-%m-%d %H:%M:%S')) AS ended_at,
         nullif(start_station_id, '') AS start_station_id, nullif(start_station_name, '') AS start_station_name,
         nullif(end_station_id, '') AS end_station_id, nullif(end_station_name, '') AS end_station_name,
         member_casual
  FROM trips QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY started_at) = 1),
pairs AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, 0 AS side, started_at FROM rides WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, end_station_name, 1, started_at FROM rides WHERE end_station_id IS NOT NULL)
SELECT station_id, station_name FROM pairs
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY side, started_at NULLS LAST, station_name NULLS LAST) = 1
