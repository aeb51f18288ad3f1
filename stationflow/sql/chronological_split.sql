WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
r AS (SELECT station_id, "timestamp", row_number() OVER (ORDER BY "timestamp", station_id) - 1 AS pos,
             count(*) OVER () AS n FROM snap)
SELECT station_id, "timestamp",
       CASE WHEN pos < floor(n * 0.7::DOUBLE) THEN 'train'
            WHEN pos < floor(n * 0.7::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'validation' ELSE 'test' END AS split
FROM r
