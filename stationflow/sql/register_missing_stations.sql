WITH rides AS (
  SELECT ride_id, rideable_type,
         coalesce(try_strptime(started_at, '%Y-%m-%d %H:%M:%S.%g'), try_strptime(started_at, '%Y-%m-%d %H:%M:%S')) AS started_at,
         coalesce(try_strptime(ended_at, '%Y-%m-%d %H:%M:%S.%g'), try_strptime(ended_at, '%Y-%m-%d %H:%M:%S')) AS ended_at,
         nullif(start_station_id, '') AS start_station_id, nullif(start_station_name, '') AS start_station_name,
         nullif(end_station_id, '') AS end_station_id, nullif(end_station_name, '') AS end_station_name,
         member_casual
  FROM trips QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY started_at) = 1),
ids AS (SELECT start_station_id AS station_id FROM rides WHERE start_station_id IS NOT NULL
        UNION SELECT end_station_id FROM rides WHERE end_station_id IS NOT NULL)
SELECT station_id, 'Historical Station ' || station_id AS name, 0::DECIMAL(10,8) AS latitude,
       0::DECIMAL(11,8) AS longitude, 30 AS capacity, false AS is_active
FROM ids WHERE station_id NOT IN (SELECT station_id FROM stations)
