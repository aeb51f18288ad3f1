WITH fleet AS (WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
latest AS (SELECT * FROM snap QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY "timestamp" DESC) = 1),
util AS (
  SELECT station_id, "timestamp", bikes_available, docks_available,
         bikes_available + docks_available AS total_capacity,
         100.0 * bikes_available / (bikes_available + docks_available) AS utilization,
         CASE WHEN bikes_available > 0 THEN 100.0 ELSE 0.0 END AS availability_rate
  FROM latest
  WHERE is_installed AND is_renting AND is_returning AND bikes_available + docks_available > 0)
SELECT * FROM util),
v AS (SELECT 'utilization' AS measure, utilization::DOUBLE AS x FROM fleet UNION ALL SELECT 'total_capacity', total_capacity::DOUBLE FROM fleet),
r AS (SELECT measure, min(x) AS lo, max(x) AS hi FROM v GROUP BY measure HAVING count(x) > 0),
binned AS (
  SELECT v.measure, CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) * 50 / (hi - lo)) + 1, 50) END::INT AS bin, count(*) AS n
  FROM v JOIN r USING (measure) WHERE x IS NOT NULL GROUP BY ALL)
SELECT r.measure, b.bin::INT AS bin, lo + (b.bin - 1) * (hi - lo) / 50 AS lower, lo + b.bin * (hi - lo) / 50 AS upper, coalesce(n, 0) AS count
FROM r, range(1, 51) b(bin) LEFT JOIN binned c ON c.measure = r.measure AND c.bin = b.bin
