WITH l AS (SELECT * FROM model_evals
           QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY evaluation_date DESC, created_at DESC, eval_id DESC) = 1),
x AS (
  SELECT model_name, 'rmse' AS metric, rmse::DOUBLE AS value,
         CASE WHEN rmse > 1.0 THEN 'critical' WHEN rmse > 0.7 THEN 'warning' END AS severity FROM l
  UNION ALL SELECT model_name, 'r2_score', r2_score::DOUBLE, CASE WHEN r2_score < 0.7 THEN 'warning' END FROM l
  UNION ALL SELECT model_name, 'mape', mape::DOUBLE, CASE WHEN mape > 25 THEN 'warning' END FROM l)
SELECT * FROM x WHERE severity IS NOT NULL
