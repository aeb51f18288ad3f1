WITH r AS (
  SELECT CAST(created_at AS DATE) AS batch_date,
         station_id IS NULL AS station_id_not_null,
         bikes_available IS NULL AS bikes_not_null,
         coalesce(bikes_available < 0 OR bikes_available > 100, false) AS bikes_in_range,
         coalesce("timestamp" < TIMESTAMP '2020-01-01' OR "timestamp" > (SELECT max(created_at) FROM status_history), false) AS timestamp_in_range,
         count(*) OVER (PARTITION BY CAST(created_at AS DATE), station_id, "timestamp") > 1 AS unique_key
  FROM status_history),
d AS (
  SELECT batch_date, count(*) AS n_total,
         count(*) FILTER (WHERE station_id_not_null) AS a, count(*) FILTER (WHERE bikes_not_null) AS b,
         count(*) FILTER (WHERE bikes_in_range) AS c, count(*) FILTER (WHERE timestamp_in_range) AS e,
         count(*) FILTER (WHERE unique_key) AS u,
         count(*) FILTER (WHERE station_id_not_null OR bikes_not_null OR bikes_in_range OR timestamp_in_range OR unique_key) AS v
  FROM r GROUP BY batch_date),
l AS (
  SELECT batch_date, n_total,
         unnest(['station_id_not_null', 'bikes_not_null', 'bikes_in_range', 'timestamp_in_range', 'unique_key', 'batch_verdict']) AS expectation,
         unnest([a, b, c, e, u, v]) AS n_failed
  FROM d)
SELECT batch_date, expectation,
       CASE WHEN expectation = 'batch_verdict' THEN CASE WHEN n_total = 0 OR n_failed > 0.5 * n_total THEN 'failed' ELSE 'passed' END
            WHEN n_failed = 0 THEN 'passed' ELSE 'failed' END AS status,
       n_failed::BIGINT AS n_failed, n_total::BIGINT AS n_total
FROM l
