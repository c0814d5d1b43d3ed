SELECT route_id, direction_id, COUNT(*) AS n_rows
FROM raw_trips
WHERE trip_id IS NOT NULL
GROUP BY route_id, direction_id
