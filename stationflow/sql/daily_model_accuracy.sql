WITH lp AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY station_id, prediction_timestamp, model_name ORDER BY created_at DESC, prediction_id DESC) = 1),
known AS (SELECT *, predicted_demand::DOUBLE AS p, actual_demand AS y FROM lp WHERE actual_demand IS NOT NULL AND NOT isnan(actual_demand))
SELECT model_name, CAST(prediction_timestamp AS DATE) AS date, count(*) AS n,
       sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae
FROM known GROUP BY 1, 2
