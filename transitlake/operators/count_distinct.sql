WITH r AS (SELECT * FROM raw_routes WHERE route_id IS NOT NULL),
     s AS (SELECT * FROM raw_stops WHERE stop_id IS NOT NULL),
     t AS (SELECT * FROM raw_trips WHERE trip_id IS NOT NULL),
     st AS (SELECT * FROM raw_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL)
SELECT s.stop_id, COUNT(DISTINCT t.route_id) AS routes_serving_stop
FROM s
LEFT JOIN st ON st.stop_id = s.stop_id
LEFT JOIN t ON t.trip_id = st.trip_id
GROUP BY s.stop_id
