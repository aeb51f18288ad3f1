WITH lp AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY station_id, prediction_timestamp, model_name ORDER BY created_at DESC, prediction_id DESC) = 1),
known AS (SELECT *, predicted_demand::DOUBLE AS p, actual_demand AS y FROM lp WHERE actual_demand IS NOT NULL AND NOT isnan(actual_demand)),
m AS (
  SELECT model_name, count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
         CASE WHEN var_pop(y) = 0 THEN NULL ELSE 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
         100 * avg(abs(y - p) / (y + 1)) AS mape
  FROM known GROUP BY model_name),
f AS (SELECT model_name, min(created_at) AS c FROM predictions GROUP BY model_name),
fi AS (SELECT model_name, c, (SELECT min(prediction_id) FROM predictions p WHERE p.model_name = f.model_name AND p.created_at = f.c) AS i FROM f),
r AS (SELECT m.model_name, m.rmse, row_number() OVER (ORDER BY m.rmse, fi.c, fi.i)::INT AS rank FROM m JOIN fi USING (model_name))
SELECT model_name, rmse, rank, rank = 1 AS is_best, rank = 1 AND rmse < 10 AS promoted,
       'v' || strftime((SELECT max(prediction_timestamp) FROM predictions), '%Y%m%d') AS model_version
FROM r
