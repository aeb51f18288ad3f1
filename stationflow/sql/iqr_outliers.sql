WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
q AS (SELECT quantile_cont(bikes_available::DOUBLE, 0.25) AS q1,
             quantile_cont(bikes_available::DOUBLE, 0.75) AS q3 FROM snap),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT station_id, "timestamp", bikes_available::DOUBLE AS value, lower_fence, upper_fence
FROM snap, f
WHERE bikes_available IS NOT NULL
  AND (bikes_available < lower_fence OR bikes_available > upper_fence)
