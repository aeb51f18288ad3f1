WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
long AS (
  SELECT 'bikes_available' AS column_name, bikes_available::DOUBLE AS v FROM snap
  UNION ALL SELECT 'docks_available', docks_available::DOUBLE FROM snap
  UNION ALL SELECT 'bikes_disabled', bikes_disabled::DOUBLE FROM snap
  UNION ALL SELECT 'docks_disabled', docks_disabled::DOUBLE FROM snap)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM long GROUP BY column_name
