SELECT 'status_history' AS table_name, status_id AS row_id, station_id FROM status_history
WHERE station_id NOT IN (SELECT station_id FROM stations)
UNION ALL
SELECT 'predictions', prediction_id, station_id FROM predictions
WHERE station_id NOT IN (SELECT station_id FROM stations)
