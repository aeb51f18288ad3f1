WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
latest AS (SELECT * FROM snap QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY "timestamp" DESC) = 1)
SELECT l.station_id, s.name, s.latitude, s.longitude, s.capacity, l.bikes_available, l.docks_available,
       l.bikes_disabled, l.docks_disabled, l."timestamp",
       CASE WHEN s.capacity = 0 THEN NULL ELSE 100.0 * l.bikes_available / s.capacity END::DOUBLE
         AS occupancy_percentage
FROM latest l JOIN stations s ON s.station_id = l.station_id
WHERE s.is_active
