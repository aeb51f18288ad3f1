SELECT station_id, prediction_timestamp,
       arg_max(predicted_demand, (created_at, prediction_id)) AS predicted_demand,
       arg_max(model_name, (created_at, prediction_id)) AS model_name,
       arg_max(model_version, (created_at, prediction_id)) AS model_version,
       (array_agg(actual_demand ORDER BY created_at, prediction_id))[1] AS actual_demand
FROM predictions GROUP BY station_id, prediction_timestamp
