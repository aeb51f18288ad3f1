WITH latest AS (
  SELECT h.*, s.capacity FROM status_history h
  LEFT JOIN stations s ON s.station_id = h.station_id
  WHERE h."timestamp" = (SELECT max(x."timestamp") FROM status_history x WHERE x.station_id = h.station_id)),
a AS (
  SELECT count(*) AS n_rows, count(*) - count(DISTINCT station_id) AS duplicate_stations,
         count(*) FILTER (WHERE capacity = 0) AS zero_capacity,
         count(*) FILTER (WHERE bikes_available < 0) AS negative_bikes,
         count(*) FILTER (WHERE docks_available < 0) AS negative_docks,
         count(*) FILTER (WHERE capacity IS NOT NULL AND bikes_available + docks_available <> capacity)
           AS capacity_mismatches,
         sum((status_id IS NULL)::INT + (station_id IS NULL)::INT + ("timestamp" IS NULL)::INT
             + (bikes_available IS NULL)::INT + (docks_available IS NULL)::INT
             + (bikes_disabled IS NULL)::INT + (docks_disabled IS NULL)::INT
             + (is_installed IS NULL)::INT + (is_renting IS NULL)::INT
             + (is_returning IS NULL)::INT + (created_at IS NULL)::INT)::BIGINT AS missing_values
  FROM latest)
SELECT *, CASE WHEN missing_values = 0 AND duplicate_stations = 0 THEN 'EXCELLENT' ELSE 'GOOD' END AS quality
FROM a
