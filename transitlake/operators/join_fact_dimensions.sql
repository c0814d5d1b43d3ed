WITH r AS (SELECT * FROM raw_routes WHERE route_id IS NOT NULL),
     s AS (SELECT * FROM raw_stops WHERE stop_id IS NOT NULL),
     t AS (SELECT * FROM raw_trips WHERE trip_id IS NOT NULL),
     st AS (SELECT * FROM raw_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL)
SELECT st.trip_id, st.stop_id, st.stop_sequence, s.stop_name, t.route_id, t.service_id,
       r.route_short_name, r.route_type
FROM st
LEFT JOIN s ON s.stop_id = st.stop_id
LEFT JOIN t ON t.trip_id = st.trip_id
LEFT JOIN r ON r.route_id = t.route_id
