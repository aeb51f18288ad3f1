WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
v AS (SELECT bikes_available::DOUBLE AS v FROM snap WHERE bikes_available IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w FROM v),
binned AS (
  SELECT CASE WHEN b.w = 0 THEN 1 ELSE least(floor((v.v - b.lo) / b.w) + 1, 50) END::INT AS bin,
         count(*) AS cnt
  FROM v, b GROUP BY 1)
SELECT g.bin::INT AS bin, b.lo + (g.bin - 1) * b.w AS lower, b.lo + g.bin * b.w AS upper,
       coalesce(binned.cnt, 0)::BIGINT AS count
FROM b, range(1, 51) AS g(bin) LEFT JOIN binned ON binned.bin = g.bin
