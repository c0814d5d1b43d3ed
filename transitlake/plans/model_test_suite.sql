WITH r AS (SELECT * FROM raw_routes WHERE route_id IS NOT NULL),
     s AS (SELECT * FROM raw_stops WHERE stop_id IS NOT NULL),
     t AS (SELECT * FROM raw_trips WHERE trip_id IS NOT NULL),
     st AS (SELECT * FROM raw_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL),
     trip_stops AS (
         SELECT st.trip_id, st.stop_id, t.route_id
         FROM st LEFT JOIN s ON s.stop_id = st.stop_id LEFT JOIN t ON t.trip_id = st.trip_id
         LEFT JOIN r ON r.route_id = t.route_id),
     per_route AS (
         SELECT r.route_short_name, COUNT(DISTINCT st.trip_id) AS total_trips, COUNT(DISTINCT st.stop_id) AS total_stops
         FROM st LEFT JOIN t ON t.trip_id = st.trip_id LEFT JOIN r ON r.route_id = t.route_id
         GROUP BY r.route_short_name, r.route_long_name),
     tests AS (
         SELECT 'stg_routes' AS model, 'route_id' AS column_name, 'not_null' AS test, COUNT(*) FILTER (WHERE route_id IS NULL) AS failures FROM r
         UNION ALL SELECT 'stg_routes', 'route_id', 'unique', (SELECT COUNT(*) FROM (SELECT route_id FROM r GROUP BY route_id HAVING COUNT(*) > 1))
         UNION ALL SELECT 'stg_routes', 'route_short_name', 'not_null', COUNT(*) FILTER (WHERE route_short_name IS NULL) FROM r
         UNION ALL SELECT 'stg_routes', 'route_long_name', 'not_null', COUNT(*) FILTER (WHERE route_long_name IS NULL) FROM r
         UNION ALL SELECT 'stg_stops', 'stop_id', 'not_null', COUNT(*) FILTER (WHERE stop_id IS NULL) FROM s
         UNION ALL SELECT 'stg_stops', 'stop_id', 'unique', (SELECT COUNT(*) FROM (SELECT stop_id FROM s GROUP BY stop_id HAVING COUNT(*) > 1))
         UNION ALL SELECT 'stg_stops', 'stop_name', 'not_null', COUNT(*) FILTER (WHERE stop_name IS NULL) FROM s
         UNION ALL SELECT 'stg_stops', 'stop_lat', 'not_null', COUNT(*) FILTER (WHERE stop_lat IS NULL) FROM s
         UNION ALL SELECT 'stg_stops', 'stop_lon', 'not_null', COUNT(*) FILTER (WHERE stop_lon IS NULL) FROM s
         UNION ALL SELECT 'stg_trips', 'trip_id', 'not_null', COUNT(*) FILTER (WHERE trip_id IS NULL) FROM t
         UNION ALL SELECT 'stg_trips', 'trip_id', 'unique', (SELECT COUNT(*) FROM (SELECT trip_id FROM t GROUP BY trip_id HAVING COUNT(*) > 1))
         UNION ALL SELECT 'stg_trips', 'route_id', 'not_null', COUNT(*) FILTER (WHERE route_id IS NULL) FROM t
         UNION ALL SELECT 'stg_stop_times', 'trip_id', 'not_null', COUNT(*) FILTER (WHERE trip_id IS NULL) FROM st
         UNION ALL SELECT 'stg_stop_times', 'stop_id', 'not_null', COUNT(*) FILTER (WHERE stop_id IS NULL) FROM st
         UNION ALL SELECT 'stg_stop_times', 'stop_sequence', 'not_null', COUNT(*) FILTER (WHERE stop_sequence IS NULL) FROM st
         UNION ALL SELECT 'fct_trip_stops', 'trip_id', 'not_null', COUNT(*) FILTER (WHERE trip_id IS NULL) FROM trip_stops
         UNION ALL SELECT 'fct_trip_stops', 'stop_id', 'not_null', COUNT(*) FILTER (WHERE stop_id IS NULL) FROM trip_stops
         UNION ALL SELECT 'fct_trip_stops', 'route_id', 'not_null', COUNT(*) FILTER (WHERE route_id IS NULL) FROM trip_stops
         UNION ALL SELECT 'fct_stops_per_route', 'route_short_name', 'not_null', COUNT(*) FILTER (WHERE route_short_name IS NULL) FROM per_route
         UNION ALL SELECT 'fct_stops_per_route', 'total_trips', 'not_null', COUNT(*) FILTER (WHERE total_trips IS NULL) FROM per_route
         UNION ALL SELECT 'fct_stops_per_route', 'total_stops', 'not_null', COUNT(*) FILTER (WHERE total_stops IS NULL) FROM per_route)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM tests
