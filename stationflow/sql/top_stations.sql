WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
latest AS (SELECT * FROM snap QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY "timestamp" DESC) = 1),
util AS (
  SELECT station_id, "timestamp", bikes_available, docks_available,
         bikes_available + docks_available AS total_capacity,
         100.0 * bikes_available / (bikes_available + docks_available) AS utilization,
         CASE WHEN bikes_available > 0 THEN 100.0 ELSE 0.0 END AS availability_rate
  FROM latest
  WHERE is_installed AND is_renting AND is_returning AND bikes_available + docks_available > 0),
j AS (SELECT u.*, s.capacity FROM util u JOIN stations s ON s.station_id = u.station_id),
r AS (
  SELECT 'utilization_high' AS ranking, station_id, utilization AS value,
         row_number() OVER (ORDER BY utilization DESC, station_id) AS rank FROM j
  UNION ALL SELECT 'utilization_low', station_id, utilization,
         row_number() OVER (ORDER BY utilization ASC, station_id) FROM j
  UNION ALL SELECT 'capacity_high', station_id, capacity::DOUBLE,
         row_number() OVER (ORDER BY capacity DESC, station_id) FROM j
  UNION ALL SELECT 'bikes_high', station_id, bikes_available::DOUBLE,
         row_number() OVER (ORDER BY bikes_available DESC, station_id) FROM j)
SELECT ranking, rank::INT AS rank, station_id, value FROM r WHERE rank <= 10
