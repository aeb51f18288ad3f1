WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
latest AS (SELECT * FROM snap QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY "timestamp" DESC) = 1),
util AS (
  SELECT station_id, "timestamp", bikes_available, docks_available,
         bikes_available + docks_available AS total_capacity,
         100.0 * bikes_available / (bikes_available + docks_available) AS utilization,
         CASE WHEN bikes_available > 0 THEN 100.0 ELSE 0.0 END AS availability_rate
  FROM latest
  WHERE is_installed AND is_renting AND is_returning AND bikes_available + docks_available > 0),
cat AS (
  SELECT station_id, utilization,
         CASE WHEN bikes_available = 0 THEN 'Empty' WHEN docks_available = 0 THEN 'Full'
              WHEN utilization > 75 THEN 'High Demand' WHEN utilization < 25 THEN 'Low Demand'
              ELSE 'Balanced' END AS category
  FROM util)
SELECT * FROM cat
