WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1)
SELECT h.station_id, h."timestamp", h.bikes_available, h.docks_available,
       s.name, s.latitude, s.longitude, s.capacity, s.is_active
FROM snap h LEFT JOIN stations s ON s.station_id = h.station_id
