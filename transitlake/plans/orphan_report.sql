WITH r AS (SELECT * FROM raw_routes WHERE route_id IS NOT NULL),
     s AS (SELECT * FROM raw_stops WHERE stop_id IS NOT NULL),
     t AS (SELECT * FROM raw_trips WHERE trip_id IS NOT NULL),
     st AS (SELECT * FROM raw_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL)
SELECT 'dropped_routes' AS "check", (SELECT COUNT(*) FROM raw_routes WHERE route_id IS NULL) AS n
UNION ALL SELECT 'dropped_stops', (SELECT COUNT(*) FROM raw_stops WHERE stop_id IS NULL)
UNION ALL SELECT 'dropped_trips', (SELECT COUNT(*) FROM raw_trips WHERE trip_id IS NULL)
UNION ALL SELECT 'dropped_stop_times', (SELECT COUNT(*) FROM raw_stop_times WHERE trip_id IS NULL OR stop_id IS NULL)
UNION ALL SELECT 'routes_without_trips',
    (SELECT COUNT(DISTINCT route_id) FROM r WHERE route_id NOT IN (SELECT route_id FROM t WHERE route_id IS NOT NULL))
UNION ALL SELECT 'unvisited_stops',
    (SELECT COUNT(DISTINCT stop_id) FROM s WHERE stop_id NOT IN (SELECT stop_id FROM st))
UNION ALL SELECT 'trips_without_stop_times',
    (SELECT COUNT(DISTINCT trip_id) FROM t WHERE trip_id NOT IN (SELECT trip_id FROM st))
UNION ALL SELECT 'stop_times_unknown_trip', (SELECT COUNT(*) FROM st WHERE trip_id NOT IN (SELECT trip_id FROM t))
UNION ALL SELECT 'stop_times_unknown_stop', (SELECT COUNT(*) FROM st WHERE stop_id NOT IN (SELECT stop_id FROM s))
UNION ALL SELECT 'trips_unknown_route',
    (SELECT COUNT(*) FROM t WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM r))
UNION ALL SELECT 'trips_null_direction', (SELECT COUNT(*) FROM t WHERE direction_id IS NULL)
UNION ALL SELECT 'lat_out_of_bounds', (SELECT COUNT(*) FROM s WHERE stop_lat < 43.0 OR stop_lat > 44.5)
UNION ALL SELECT 'lon_out_of_bounds', (SELECT COUNT(*) FROM s WHERE stop_lon < -80.0 OR stop_lon > -78.0)
