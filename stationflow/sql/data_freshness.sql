WITH n AS (
  SELECT 'status_history' AS table_name, max("timestamp") AS newest, max(created_at) AS c FROM status_history
  UNION ALL SELECT 'weather', max("timestamp"), max(created_at) FROM weather
  UNION ALL SELECT 'predictions', max(created_at), max(created_at) FROM predictions),
a AS (SELECT max(c) AS as_of FROM n),
m AS (SELECT table_name, newest, (epoch_us(as_of) - epoch_us(newest)) / 60000000.0 AS minutes_since FROM n, a)
SELECT *, CASE WHEN minutes_since < 30 THEN 'green' WHEN minutes_since < 120 THEN 'yellow' ELSE 'red' END AS level FROM m
