WITH e AS (SELECT file_name, landed_at, unnest(data.stations) AS s, generate_subscripts(data.stations, 1) AS pos
           FROM station_info_feed),
b AS (
  SELECT s.station_id, s.name, s.lat, s.lon, s.capacity FROM e
  WHERE s.station_id IS NOT NULL AND s.name IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL AND s.capacity IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s.station_id ORDER BY landed_at DESC, file_name DESC, pos DESC) = 1),
a AS (SELECT max(landed_at) AS as_of FROM station_info_feed)
SELECT coalesce(st.station_id, b.station_id) AS station_id,
       CASE WHEN b.station_id IS NOT NULL THEN b.name ELSE st.name END AS name,
       CASE WHEN b.station_id IS NOT NULL THEN b.lat::DECIMAL(10,8) ELSE st.latitude END AS latitude,
       CASE WHEN b.station_id IS NOT NULL THEN b.lon::DECIMAL(11,8) ELSE st.longitude END AS longitude,
       CASE WHEN b.station_id IS NOT NULL THEN b.capacity ELSE st.capacity END AS capacity,
       CASE WHEN b.station_id IS NOT NULL THEN true ELSE st.is_active END AS is_active,
       CASE WHEN b.station_id IS NOT NULL THEN coalesce(st.created_at, a.as_of) ELSE st.created_at END AS created_at,
       CASE WHEN b.station_id IS NOT NULL THEN a.as_of ELSE st.updated_at END AS updated_at
FROM stations st FULL OUTER JOIN b ON st.station_id = b.station_id, a
