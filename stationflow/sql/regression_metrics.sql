WITH lp AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY station_id, prediction_timestamp, model_name ORDER BY created_at DESC, prediction_id DESC) = 1),
known AS (SELECT *, predicted_demand::DOUBLE AS p, actual_demand AS y FROM lp WHERE actual_demand IS NOT NULL AND NOT isnan(actual_demand)),
m AS (
  SELECT model_name, count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
         CASE WHEN var_pop(y) = 0 THEN NULL ELSE 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
         100 * avg(abs(y - p) / (y + 1)) AS mape
  FROM known GROUP BY model_name)
SELECT * FROM m
