WITH r AS (SELECT * FROM raw_routes WHERE route_id IS NOT NULL),
     s AS (SELECT * FROM raw_stops WHERE stop_id IS NOT NULL),
     t AS (SELECT * FROM raw_trips WHERE trip_id IS NOT NULL),
     st AS (SELECT * FROM raw_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL)
SELECT r.route_id, r.route_short_name, t.trip_id, st.stop_id
FROM r
LEFT JOIN t ON t.route_id = r.route_id
LEFT JOIN st ON st.trip_id = t.trip_id
