SELECT 'station_information' AS feed, file_name,
       coalesce(len(data.stations) > 0 AND data.stations[1].station_id IS NOT NULL AND data.stations[1].name IS NOT NULL
                AND data.stations[1].lat IS NOT NULL AND data.stations[1].lon IS NOT NULL
                AND data.stations[1].capacity IS NOT NULL, false) AS is_valid
FROM station_info_feed
UNION ALL
SELECT 'station_status', file_name,
       coalesce(len(data.stations) > 0 AND data.stations[1].station_id IS NOT NULL
                AND data.stations[1].num_bikes_available IS NOT NULL
                AND data.stations[1].num_docks_available IS NOT NULL, false)
FROM status_feed
UNION ALL
SELECT 'weather', file_name,
       coalesce(dt IS NOT NULL AND wind IS NOT NULL AND len(weather) > 0 AND main.temp IS NOT NULL
                AND main.humidity IS NOT NULL AND main.pressure IS NOT NULL, false)
FROM weather_feed
