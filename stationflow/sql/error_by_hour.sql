WITH lp AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY station_id, prediction_timestamp, model_name ORDER BY created_at DESC, prediction_id DESC) = 1),
known AS (SELECT *, predicted_demand::DOUBLE AS p, actual_demand AS y FROM lp WHERE actual_demand IS NOT NULL AND NOT isnan(actual_demand)),
h AS (SELECT hour(prediction_timestamp)::INT AS hour_of_day, count(*) AS n, avg(abs(y - p)) AS mae, avg(y - p) AS mean_residual
      FROM known GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY mae DESC, hour_of_day) <= 5 AS is_worst FROM h
