SELECT station_id, "timestamp", bikes_available, docks_available, bikes_disabled, docks_disabled, is_installed, is_renting, is_returning
FROM status_history
UNION ALL
SELECT station_id, "timestamp", bikes_available, docks_available, 0, 0, true, true, true FROM (
WITH rides AS (
  SELECT ride_id, rideable_type,
         coalesce(try_strptime(started_at, '%Y-%m-%d %H:%M:%S.%g'), try_strptime(started_at, '%Y-%m-%d %H:%M:%S')) AS started_at,
         coalesce(try_strptime(ended_at, '%Y-%m-%d %H:%M:%S.%g'), try_strptime(ended_at, '%Y-%m-%d %H:%M:%S')) AS ended_at,
         nullif(start_station_id, '') AS start_station_id, nullif(start_station_name, '') AS start_station_name,
         nullif(end_station_id, '') AS end_station_id, nullif(end_station_name, '') AS end_station_name,
         member_casual
  FROM trips QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY started_at) = 1),
ev AS (
  SELECT start_station_id AS station_id, date_trunc('hour', started_at) AS hour, 1 AS dep, 0 AS arr FROM rides WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, date_trunc('hour', started_at), 0, 1 FROM rides WHERE end_station_id IS NOT NULL),
counts AS (SELECT station_id, hour, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals FROM ev GROUP BY 1, 2)
SELECT c.station_id, c.hour AS "timestamp",
       least(30, greatest(0, 20 - departures + arrivals))::INT AS bikes_available,
       (30 - least(30, greatest(0, 20 - departures + arrivals)))::INT AS docks_available
FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM status_history h WHERE h.station_id = c.station_id AND h."timestamp" = c.hour))
