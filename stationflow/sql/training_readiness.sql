WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1)
SELECT count(*) AS feature_count, min("timestamp") AS oldest, max("timestamp") AS newest,
       CASE WHEN count(*) < 100 THEN 'failed' ELSE 'passed' END AS status
FROM snap
