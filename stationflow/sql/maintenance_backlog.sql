WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
t AS (SELECT max("timestamp") AS as_of FROM status_history),
s AS (
  SELECT station_id, "timestamp", bikes_disabled, docks_disabled, bikes_disabled > 0 OR docks_disabled > 0 AS broken,
         lead("timestamp") OVER (PARTITION BY station_id ORDER BY "timestamp") AS next_time
  FROM snap WHERE bikes_disabled IS NOT NULL AND docks_disabled IS NOT NULL),
cost AS (
  SELECT station_id, greatest(0, epoch_us(next_time) - greatest(epoch_us("timestamp"), epoch_us(as_of - INTERVAL 30 DAYS))) / 3600000000.0 AS hours, bikes_disabled, docks_disabled
  FROM s, t WHERE next_time IS NOT NULL),
sums AS (SELECT station_id, sum(bikes_disabled * hours) AS bike_hours, sum(docks_disabled * hours) AS dock_hours FROM cost GROUP BY station_id),
sound AS (SELECT station_id, max("timestamp") AS last_sound FROM s WHERE NOT broken GROUP BY station_id)
SELECT s.station_id, s."timestamp", bikes_disabled, docks_disabled,
       (SELECT min(b."timestamp") FROM s b WHERE b.station_id = s.station_id AND (last_sound IS NULL OR b."timestamp" > last_sound)) AS broken_since,
       coalesce(bike_hours, 0) AS bike_hours, coalesce(dock_hours, 0) AS dock_hours
FROM s LEFT JOIN sums USING (station_id) LEFT JOIN sound USING (station_id) WHERE next_time IS NULL
