WITH a AS (SELECT CAST(max("timestamp") AS DATE) AS d FROM status_history),
g AS (SELECT CAST("timestamp" AS DATE) AS date, count(*) AS n_rows FROM status_history, a
      WHERE CAST("timestamp" AS DATE) > a.d - 30 AND CAST("timestamp" AS DATE) <= a.d GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY date DESC) AS k FROM g)
SELECT date, n_rows, avg(n_rows) OVER () AS mean_rows, min(n_rows) OVER () AS min_rows, max(n_rows) OVER () AS max_rows,
       avg(CASE WHEN k <= 3 THEN n_rows END) OVER () < 0.7 * avg(n_rows) OVER () AS critical
FROM r
