WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
a AS (SELECT max("timestamp") AS as_of FROM status_history),
l AS (
  SELECT c.column_name, c.v, CASE WHEN s."timestamp" > a.as_of - INTERVAL 7 DAY THEN 1 ELSE 0 END AS side
  FROM snap s, a,
       LATERAL (VALUES ('bikes_available', s.bikes_available::DOUBLE), ('docks_available', s.docks_available::DOUBLE),
                       ('bikes_disabled', s.bikes_disabled::DOUBLE), ('docks_disabled', s.docks_disabled::DOUBLE)) c(column_name, v)
  WHERE c.v IS NOT NULL AND s."timestamp" <= a.as_of),
cnt AS (SELECT column_name, v, count(*) FILTER (WHERE side = 0) AS b, count(*) FILTER (WHERE side = 1) AS c FROM l GROUP BY 1, 2),
cdf AS (SELECT column_name, sum(b) OVER w AS cb, sum(c) OVER w AS cc, sum(b) OVER (PARTITION BY column_name) AS n,
               sum(c) OVER (PARTITION BY column_name) AS m
        FROM cnt WINDOW w AS (PARTITION BY column_name ORDER BY v ROWS UNBOUNDED PRECEDING)),
st AS (SELECT column_name, max(n) AS n, max(m) AS m,
              max(abs(CASE WHEN n > 0 THEN cb / n END - CASE WHEN m > 0 THEN cc / m END)) AS d FROM cdf GROUP BY 1),
names AS (SELECT * FROM (VALUES ('bikes_available'), ('docks_available'), ('bikes_disabled'), ('docks_disabled')) t(column_name)),
o AS (
  SELECT names.column_name, coalesce(n, 0)::BIGINT AS n_baseline, coalesce(m, 0)::BIGINT AS n_current,
         CASE WHEN n > 0 AND m > 0 THEN d END AS d_statistic,
         CASE WHEN n > 0 AND m > 0 THEN 1.358 * sqrt((n + m)::DOUBLE / (n * m)) END AS threshold
  FROM names LEFT JOIN st USING (column_name)),
f AS (SELECT *, coalesce(d_statistic > threshold, false) AS drifted FROM o)
SELECT *, sum(drifted::INT) OVER () / 4.0 AS drift_share, sum(drifted::INT) OVER () / 4.0 >= 0.5 AS dataset_drift FROM f
