WITH rides AS (
  SELECT ride_id, rideable_type,
         coalesce(try_strptime(started_at, '%Y-%m-%d %H:%M:%S.%g'), try_strptime(started_at, '%Y-%m-%d %H:%M:%S')) AS started_at,
         coalesce(try_strptime(ended_at, '%Y-%m-%d %H:%M:%S.%g'), try_strptime(ended_at, '%Y-%m-%d %H:%M:%S')) AS ended_at,
         nullif(start_station_id, '') AS start_station_id, nullif(start_station_name, '') AS start_station_name,
         nullif(end_station_id, '') AS end_station_id, nullif(end_station_name, '') AS end_station_name,
         member_casual
  FROM trips QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY started_at) = 1),
ev AS (
  SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS date, 1 AS dep, 0 AS arr FROM rides WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM rides WHERE end_station_id IS NOT NULL)
SELECT station_id, date, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
       (sum(arr) - sum(dep))::BIGINT AS net_flow
FROM ev GROUP BY 1, 2
