WITH a AS (SELECT max(evaluation_date) AS as_of FROM model_evals),
g AS (
  SELECT model_name, model_version, avg(rmse::DOUBLE) AS avg_rmse, avg(mae::DOUBLE) AS avg_mae,
         avg(mape::DOUBLE) AS avg_mape, avg(r2_score::DOUBLE) AS avg_r2, count(*) AS n_evals
  FROM model_evals, a WHERE evaluation_date > as_of - 30 AND evaluation_date <= as_of
  GROUP BY model_name, model_version)
SELECT *, row_number() OVER (ORDER BY avg_rmse NULLS LAST, model_name, model_version)::INT AS rank FROM g
