SELECT stop_id, CAST(stop_lat AS DOUBLE) AS stop_lat, CAST(stop_lon AS DOUBLE) AS stop_lon
FROM raw_stops
WHERE stop_id IS NOT NULL
