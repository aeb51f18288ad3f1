WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
valid AS (
  SELECT * FROM status_feed
  WHERE coalesce(len(data.stations) > 0 AND data.stations[1].station_id IS NOT NULL
                 AND data.stations[1].num_bikes_available IS NOT NULL AND data.stations[1].num_docks_available IS NOT NULL, false)),
e AS (SELECT file_name, landed_at, last_updated, unnest(data.stations) AS s, generate_subscripts(data.stations, 1) AS pos FROM valid),
landed AS (
  SELECT s.station_id, coalesce(make_timestamp(last_updated * 1000000), date_trunc('second', landed_at)) AS "timestamp",
         s.num_bikes_available AS bikes_available, s.num_docks_available AS docks_available,
         coalesce(s.num_bikes_disabled, 0) AS bikes_disabled, coalesce(s.num_docks_disabled, 0) AS docks_disabled,
         CASE WHEN lower(s.is_installed) IS NULL THEN true WHEN lower(s.is_installed) IN ('1', 'true') THEN true WHEN lower(s.is_installed) IN ('0', 'false') THEN false END AS is_installed,
         CASE WHEN lower(s.is_renting) IS NULL THEN true WHEN lower(s.is_renting) IN ('1', 'true') THEN true WHEN lower(s.is_renting) IN ('0', 'false') THEN false END AS is_renting,
         CASE WHEN lower(s.is_returning) IS NULL THEN true WHEN lower(s.is_returning) IN ('1', 'true') THEN true WHEN lower(s.is_returning) IN ('0', 'false') THEN false END AS is_returning,
         landed_at, file_name, pos
  FROM e WHERE s.station_id IS NOT NULL AND s.num_bikes_available IS NOT NULL AND s.num_docks_available IS NOT NULL),
first_landed AS (SELECT * FROM landed QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY landed_at, file_name, pos) = 1)
SELECT station_id, "timestamp", bikes_available, docks_available, bikes_disabled, docks_disabled, is_installed, is_renting, is_returning FROM snap
UNION ALL
SELECT station_id, "timestamp", bikes_available, docks_available, bikes_disabled, docks_disabled, is_installed, is_renting, is_returning
FROM first_landed f WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.station_id = f.station_id AND s."timestamp" = f."timestamp")
