WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
h AS (SELECT station_id, "timestamp", hour("timestamp") AS h, month("timestamp") AS m,
             isodow("timestamp") - 1 AS d FROM snap)
SELECT station_id, "timestamp",
       CASE WHEN m IN (12, 1, 2) THEN 'winter' WHEN m IN (3, 4, 5) THEN 'spring'
            WHEN m IN (6, 7, 8) THEN 'summer' ELSE 'fall' END AS season,
       CASE WHEN h BETWEEN 6 AND 11 THEN 'morning' WHEN h BETWEEN 12 AND 17 THEN 'afternoon'
            WHEN h BETWEEN 18 AND 21 THEN 'evening' ELSE 'night' END AS part_of_day,
       (d < 5 AND (h BETWEEN 7 AND 9 OR h BETWEEN 17 AND 20))::INT AS is_rush_hour,
       (h BETWEEN 6 AND 12)::INT AS is_morning, (h BETWEEN 12 AND 18)::INT AS is_afternoon,
       (h BETWEEN 18 AND 22)::INT AS is_evening,
       (NOT (h BETWEEN 6 AND 12 OR h BETWEEN 12 AND 18 OR h BETWEEN 18 AND 22))::INT AS is_night
FROM h
