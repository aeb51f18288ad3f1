WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
p AS (
  SELECT * FROM predictions QUALIFY row_number() OVER (
    PARTITION BY station_id, prediction_timestamp, model_name ORDER BY created_at DESC, prediction_id DESC) = 1),
based AS (
  SELECT p.model_name, coalesce(prediction_horizon_hours, 1) AS horizon_hours, actual_demand AS y, predicted_demand::DOUBLE AS f,
         confidence_interval_lower::DOUBLE AS lo, confidence_interval_upper::DOUBLE AS hi,
         (SELECT arg_max(s.bikes_available, s."timestamp") FROM snap s
          WHERE s.station_id = p.station_id AND s."timestamp" < p.prediction_timestamp AND s."timestamp" <= p.created_at) AS b
  FROM p WHERE actual_demand IS NOT NULL AND NOT isnan(actual_demand)),
e AS (
  SELECT model_name, horizon_hours, count(*) AS n, sqrt(avg((y - f) ** 2)) AS rmse, sqrt(avg((y - b) ** 2)) AS baseline_rmse,
         100 * avg(CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN (y BETWEEN lo AND hi)::INT END) AS interval_hit_pct
  FROM based WHERE b IS NOT NULL GROUP BY ALL)
SELECT model_name, horizon_hours, n, rmse, baseline_rmse, 1 - rmse / nullif(baseline_rmse, 0) AS skill, interval_hit_pct FROM e
