SELECT 'status_history' AS table_name, count(*) AS row_count, min("timestamp") AS first_time,
       max("timestamp") AS last_time, count(DISTINCT station_id) AS station_count
FROM status_history
UNION ALL
SELECT 'weather', count(*), min("timestamp"), max("timestamp"), NULL::BIGINT FROM weather
