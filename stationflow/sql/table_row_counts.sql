SELECT 'stations' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE is_active) AS active_stations FROM stations
UNION ALL SELECT 'status_history', count(*), NULL::BIGINT FROM status_history
UNION ALL SELECT 'weather', count(*), NULL::BIGINT FROM weather
UNION ALL SELECT 'predictions', count(*), NULL::BIGINT FROM predictions
UNION ALL SELECT 'model_evals', count(*), NULL::BIGINT FROM model_evals
