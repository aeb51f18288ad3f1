WITH n AS (SELECT count(*) AS n FROM status_history),
m AS (
  SELECT 'status_id' AS column_name, count(*) FILTER (WHERE status_id IS NULL) AS c FROM status_history
  UNION ALL SELECT 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM status_history
  UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM status_history
  UNION ALL SELECT 'bikes_available', count(*) FILTER (WHERE bikes_available IS NULL) FROM status_history
  UNION ALL SELECT 'docks_available', count(*) FILTER (WHERE docks_available IS NULL) FROM status_history
  UNION ALL SELECT 'bikes_disabled', count(*) FILTER (WHERE bikes_disabled IS NULL) FROM status_history
  UNION ALL SELECT 'docks_disabled', count(*) FILTER (WHERE docks_disabled IS NULL) FROM status_history
  UNION ALL SELECT 'is_installed', count(*) FILTER (WHERE is_installed IS NULL) FROM status_history
  UNION ALL SELECT 'is_renting', count(*) FILTER (WHERE is_renting IS NULL) FROM status_history
  UNION ALL SELECT 'is_returning', count(*) FILTER (WHERE is_returning IS NULL) FROM status_history
  UNION ALL SELECT 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM status_history),
a AS (SELECT column_name, c, (SELECT n FROM n) AS cells FROM m
      UNION ALL SELECT '__all__', sum(c), (SELECT n FROM n) * 11 FROM m)
SELECT column_name, c::BIGINT AS missing_count,
       CASE WHEN cells = 0 THEN 0.0 ELSE 100.0 * c / cells END::DOUBLE AS missing_pct
FROM a
