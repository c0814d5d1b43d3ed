WITH r AS (SELECT * FROM raw_routes WHERE route_id IS NOT NULL),
     t AS (SELECT * FROM raw_trips WHERE trip_id IS NOT NULL),
     st AS (SELECT * FROM raw_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL)
SELECT r.route_short_name, r.route_long_name, t.service_id,
       COUNT(DISTINCT t.trip_id) AS total_trips,
       COUNT(st.trip_id) AS stop_events
FROM t
LEFT JOIN r ON r.route_id = t.route_id
LEFT JOIN st ON st.trip_id = t.trip_id
GROUP BY r.route_short_name, r.route_long_name, t.service_id
