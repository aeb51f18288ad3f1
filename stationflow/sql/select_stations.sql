SELECT station_id, name, latitude, longitude, capacity, is_active FROM stations WHERE is_active
