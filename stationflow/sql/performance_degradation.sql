WITH a AS (SELECT max(evaluation_date) AS as_of FROM model_evals)
SELECT model_name,
       count(*) FILTER (WHERE evaluation_date > as_of - 7 AND evaluation_date <= as_of AND rmse IS NOT NULL) AS n_evals,
       avg(rmse::DOUBLE) FILTER (WHERE evaluation_date > as_of - 7 AND evaluation_date <= as_of AND rmse IS NOT NULL) AS mean_rmse,
       coalesce(avg(rmse::DOUBLE) FILTER (WHERE evaluation_date > as_of - 7 AND evaluation_date <= as_of AND rmse IS NOT NULL) > 1.0, false) AS degraded
FROM model_evals, a GROUP BY model_name
