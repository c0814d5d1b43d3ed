WITH r AS (SELECT route_id FROM raw_routes WHERE route_id IS NOT NULL),
     t AS (SELECT trip_id, route_id FROM raw_trips WHERE trip_id IS NOT NULL),
     st AS (SELECT trip_id, stop_id FROM raw_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL)
SELECT r.route_id,
       COUNT(st.trip_id) AS events,
       COUNT(DISTINCT t.trip_id) AS trips,
       CAST(COUNT(st.trip_id) AS DOUBLE) / NULLIF(COUNT(DISTINCT t.trip_id), 0) AS ratio
FROM r
LEFT JOIN t ON t.route_id = r.route_id
LEFT JOIN st ON st.trip_id = t.trip_id
GROUP BY r.route_id
