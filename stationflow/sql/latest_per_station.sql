WITH snap AS (SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY created_at, status_id) = 1)
SELECT station_id, "timestamp", bikes_available, docks_available, bikes_disabled, docks_disabled,
       is_installed, is_renting, is_returning
FROM snap QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY "timestamp" DESC) = 1
