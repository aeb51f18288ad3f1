WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1),
s AS (
  SELECT station_id, "timestamp" AS t, lag("timestamp") OVER w AS since, coalesce(bikes_available, 0) + coalesce(bikes_disabled, 0) AS stock,
         lag(coalesce(bikes_available, 0) + coalesce(bikes_disabled, 0)) OVER w AS before
  FROM snap WINDOW w AS (PARTITION BY station_id ORDER BY "timestamp")),
rides AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY ride_id) = 1),
events AS (
  SELECT start_station_id AS station_id, started_at::TIMESTAMP AS at, 1 AS departures, 0 AS arrivals FROM rides
  UNION ALL SELECT end_station_id, ended_at::TIMESTAMP, 0, 1 FROM rides),
counted AS (
  SELECT s.station_id, s.t, sum(departures) AS departures, sum(arrivals) AS arrivals
  FROM events e ASOF JOIN s ON e.station_id = s.station_id AND e.at <= s.t WHERE s.since IS NOT NULL GROUP BY ALL),
i AS (
  SELECT s.station_id, s.t, stock - before AS change, coalesce(departures, 0) AS d, coalesce(arrivals, 0) AS a
  FROM s LEFT JOIN counted USING (station_id, t) WHERE since IS NOT NULL)
SELECT station_id, t::DATE AS date, sum(change)::BIGINT AS stock_change, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals,
       sum(greatest(change + d - a, 0))::BIGINT AS bikes_brought, sum(greatest(a - d - change, 0))::BIGINT AS bikes_taken
FROM i GROUP BY ALL
