SELECT stop_id, stop_name, CAST(stop_lat AS DOUBLE) AS stop_lat, CAST(stop_lon AS DOUBLE) AS stop_lon, loaded_at
FROM raw_stops
WHERE stop_id IS NOT NULL
