WITH snap AS (SELECT DISTINCT station_id, "timestamp" FROM status_history),
stored AS (SELECT DISTINCT feature_version, station_id, "timestamp" FROM features),
days AS (SELECT "timestamp"::DATE AS date FROM snap UNION SELECT "timestamp"::DATE FROM stored),
frame AS (SELECT v.feature_version, d.date FROM (SELECT DISTINCT feature_version FROM features) v, days d),
polled AS (SELECT "timestamp"::DATE AS date, count(*) AS n FROM snap GROUP BY ALL),
kept AS (
  SELECT f.feature_version, f."timestamp"::DATE AS date, count(*) AS n, count(s.station_id) AS covered, min(f."timestamp") AS first_time, max(f."timestamp") AS last_time
  FROM stored f LEFT JOIN snap s USING (station_id, "timestamp") GROUP BY ALL)
SELECT f.feature_version, f.date, coalesce(p.n, 0) AS n_snapshots, coalesce(k.n, 0) AS n_features,
       coalesce(p.n, 0) - coalesce(k.covered, 0) AS n_missing, 100.0 * coalesce(k.covered, 0) / nullif(p.n, 0) AS coverage_pct, first_time, last_time
FROM frame f LEFT JOIN polled p USING (date) LEFT JOIN kept k USING (feature_version, date)
