WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
counted AS (
  SELECT station_id, "timestamp", CASE WHEN bikes_available = 0 THEN 'empty' WHEN docks_available = 0 THEN 'full' ELSE 'stocked' END AS state,
         lead("timestamp") OVER (PARTITION BY station_id ORDER BY "timestamp") AS next_time,
         row_number() OVER (PARTITION BY station_id ORDER BY "timestamp") AS place
  FROM snap WHERE is_installed AND is_renting AND is_returning AND bikes_available + docks_available > 0),
islands AS (SELECT *, place - row_number() OVER (PARTITION BY station_id, state ORDER BY "timestamp") AS island FROM counted),
spells AS (
  SELECT station_id, state, min("timestamp") AS start_time, max("timestamp") AS last_time, count(*) AS n_snapshots
  FROM islands WHERE state <> 'stocked' GROUP BY station_id, state, island)
SELECT s.station_id, s.state, start_time, last_time, next_time AS end_time, n_snapshots, epoch_us(next_time - start_time) / 60000000.0 AS duration_minutes
FROM spells s JOIN counted c ON c.station_id = s.station_id AND c."timestamp" = last_time
