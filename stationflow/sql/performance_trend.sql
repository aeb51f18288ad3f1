SELECT eval_id, model_name, evaluation_date, model_version, rmse::DOUBLE AS rmse, mae::DOUBLE AS mae, mape::DOUBLE AS mape, r2_score::DOUBLE AS r2_score
FROM model_evals WHERE evaluation_date > (SELECT max(evaluation_date) FROM model_evals) - 30
