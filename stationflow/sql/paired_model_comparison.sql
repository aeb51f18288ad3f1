WITH p AS (
  SELECT * FROM predictions QUALIFY row_number() OVER (
    PARTITION BY station_id, prediction_timestamp, model_name ORDER BY created_at DESC, prediction_id DESC) = 1),
e AS (SELECT station_id, prediction_timestamp, model_name, abs(actual_demand - predicted_demand::DOUBLE) AS error
      FROM p WHERE actual_demand IS NOT NULL AND NOT isnan(actual_demand)),
c AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n, avg(a.error) AS mae_a, avg(b.error) AS mae_b,
         stddev_samp(a.error - b.error) / sqrt(count(*)) AS std_error
  FROM e a JOIN e b USING (station_id, prediction_timestamp) WHERE a.model_name < b.model_name GROUP BY ALL)
SELECT *, CASE WHEN abs(mae_a - mae_b) > 1.96 * std_error THEN CASE WHEN mae_a < mae_b THEN model_a ELSE model_b END END AS winner FROM c
