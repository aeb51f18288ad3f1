SELECT file_name, last_updated, s.station_id, s.name, s.lat AS latitude, s.lon AS longitude, s.capacity,
       true AS is_active
FROM (SELECT file_name, last_updated, unnest(data.stations) AS s FROM station_info_feed)
