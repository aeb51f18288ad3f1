WITH e AS (
  SELECT file_name, landed_at, last_updated, unnest(data.stations) AS s FROM status_feed),
f AS (
  SELECT *, lower(s.is_installed) AS i, lower(s.is_renting) AS r, lower(s.is_returning) AS t FROM e)
SELECT file_name, s.station_id,
       coalesce(make_timestamp(last_updated * 1000000), date_trunc('second', landed_at)) AS "timestamp",
       s.num_bikes_available AS bikes_available, s.num_docks_available AS docks_available,
       coalesce(s.num_bikes_disabled, 0) AS bikes_disabled, coalesce(s.num_docks_disabled, 0) AS docks_disabled,
       CASE WHEN i IS NULL THEN true WHEN i IN ('1', 'true') THEN true WHEN i IN ('0', 'false') THEN false END AS is_installed,
       CASE WHEN r IS NULL THEN true WHEN r IN ('1', 'true') THEN true WHEN r IN ('0', 'false') THEN false END AS is_renting,
       CASE WHEN t IS NULL THEN true WHEN t IN ('1', 'true') THEN true WHEN t IN ('0', 'false') THEN false END AS is_returning
FROM f
