WITH a AS (SELECT CAST(max("timestamp") AS DATE) AS d FROM status_history),
g AS (
  SELECT CAST("timestamp" AS DATE) AS date, count(*) AS n_rows,
         count(*) FILTER (WHERE bikes_available IS NULL) AS missing_bikes,
         count(*) FILTER (WHERE docks_available IS NULL) AS missing_docks,
         count(*) FILTER (WHERE bikes_disabled IS NULL) AS missing_bikes_disabled,
         count(*) FILTER (WHERE docks_disabled IS NULL) AS missing_docks_disabled,
         100.0 * count(*) FILTER (WHERE bikes_available IS NULL OR docks_available IS NULL OR bikes_disabled IS NULL
                                  OR docks_disabled IS NULL) / count(*) AS missing_pct
  FROM status_history, a WHERE CAST("timestamp" AS DATE) > a.d - 7 AND CAST("timestamp" AS DATE) <= a.d
  GROUP BY 1)
SELECT *, date = max(date) OVER () AND missing_pct > 5 AS warning FROM g
