WITH rides AS (
  SELECT * FROM trips WHERE start_station_id <> '' AND end_station_id <> '' QUALIFY row_number() OVER (PARTITION BY ride_id) = 1),
timed AS (SELECT start_station_id AS a, end_station_id AS b, epoch_us(ended_at::TIMESTAMP - started_at::TIMESTAMP) / 60000000.0 AS minutes FROM rides),
pairs AS (SELECT a, b, count(*) AS n, median(CASE WHEN minutes >= 0 THEN minutes END) AS m FROM timed GROUP BY a, b)
SELECT p.a AS start_station_id, p.b AS end_station_id, p.n AS n_trips,
       CASE WHEN p.a = p.b THEN 0 ELSE p.n - coalesce(q.n, 0) END AS net_trips, p.m AS median_minutes
FROM pairs p LEFT JOIN pairs q ON q.a = p.b AND q.b = p.a
