WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
latest AS (SELECT * FROM snap QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY "timestamp" DESC) = 1),
util AS (
  SELECT station_id, "timestamp", bikes_available, docks_available,
         bikes_available + docks_available AS total_capacity,
         100.0 * bikes_available / (bikes_available + docks_available) AS utilization,
         CASE WHEN bikes_available > 0 THEN 100.0 ELSE 0.0 END AS availability_rate
  FROM latest
  WHERE is_installed AND is_renting AND is_returning AND bikes_available + docks_available > 0),
j AS (SELECT u.utilization, s.capacity::DOUBLE AS capacity FROM util u JOIN stations s ON s.station_id = u.station_id),
a AS (SELECT count(*) AS n, covar_pop(capacity, utilization) AS c,
             stddev_pop(capacity) * stddev_pop(utilization) AS d FROM j)
SELECT n, r, CASE WHEN abs(r) < 0.3 THEN 'weak' WHEN abs(r) < 0.7 THEN 'moderate'
                  WHEN r IS NOT NULL THEN 'strong' END AS strength
FROM (SELECT n, CASE WHEN d = 0 OR d IS NULL THEN NULL ELSE c / d END AS r FROM a)
