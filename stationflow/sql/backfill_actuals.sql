WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
a AS (SELECT max(prediction_timestamp) AS as_of FROM predictions),
j AS (
  SELECT p.prediction_id, p.actual_demand,
         (SELECT s.bikes_available::DOUBLE FROM snap s WHERE s.station_id = p.station_id AND s."timestamp" = p.prediction_timestamp) AS b,
         p.actual_demand IS NULL AND p.prediction_timestamp >= a.as_of - INTERVAL 24 HOUR AS eligible
  FROM predictions p, a)
SELECT prediction_id, CASE WHEN eligible AND b IS NOT NULL THEN b ELSE actual_demand END AS actual_demand,
       coalesce(eligible AND b IS NOT NULL, false) AS updated
FROM j
