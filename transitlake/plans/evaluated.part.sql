-- Every declared expectation with what was observed: the relation ``evaluated``.
WITH r AS (SELECT * FROM raw_routes WHERE route_id IS NOT NULL),
     s AS (SELECT * FROM raw_stops WHERE stop_id IS NOT NULL),
     t AS (SELECT * FROM raw_trips WHERE trip_id IS NOT NULL),
     st AS (SELECT * FROM raw_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL),
     busiest AS (
         SELECT r.route_short_name, r.route_long_name, r.route_type,
                COUNT(DISTINCT t.trip_id) AS total_trips,
                COUNT(DISTINCT st.stop_id) AS unique_stops,
                COUNT(st.trip_id) AS total_stop_events,
                CAST(CAST((200 * COUNT(st.trip_id) + COUNT(DISTINCT t.trip_id))
                          // NULLIF(2 * COUNT(DISTINCT t.trip_id), 0) AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2))
                    AS avg_stops_per_trip
         FROM r LEFT JOIN t ON t.route_id = r.route_id LEFT JOIN st ON st.trip_id = t.trip_id
         GROUP BY r.route_short_name, r.route_long_name, r.route_type),
     checks AS (
         SELECT 'routes' AS suite, 1 AS position, 'expect_column_values_to_not_be_null' AS check_type, 'route_id' AS column_name,
                CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, COUNT(*) FILTER (WHERE route_id IS NULL) AS observed FROM r
         UNION ALL SELECT 'routes', 2, 'expect_column_values_to_not_be_null', 'route_short_name', NULL, NULL, COUNT(*) FILTER (WHERE route_short_name IS NULL) FROM r
         UNION ALL SELECT 'routes', 3, 'expect_column_values_to_not_be_null', 'route_long_name', NULL, NULL, COUNT(*) FILTER (WHERE route_long_name IS NULL) FROM r
         UNION ALL SELECT 'routes', 4, 'expect_column_values_to_be_unique', 'route_id', NULL, NULL,
                   COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM r GROUP BY route_id HAVING COUNT(*) > 1)), 0)
         UNION ALL SELECT 'routes', 5, 'expect_table_row_count_to_be_between', NULL, 100, 500, COUNT(*) FROM r
         UNION ALL SELECT 'stops', 1, 'expect_column_values_to_not_be_null', 'stop_id', NULL, NULL, COUNT(*) FILTER (WHERE stop_id IS NULL) FROM s
         UNION ALL SELECT 'stops', 2, 'expect_column_values_to_not_be_null', 'stop_name', NULL, NULL, COUNT(*) FILTER (WHERE stop_name IS NULL) FROM s
         UNION ALL SELECT 'stops', 3, 'expect_column_values_to_not_be_null', 'stop_lat', NULL, NULL, COUNT(*) FILTER (WHERE stop_lat IS NULL) FROM s
         UNION ALL SELECT 'stops', 4, 'expect_column_values_to_not_be_null', 'stop_lon', NULL, NULL, COUNT(*) FILTER (WHERE stop_lon IS NULL) FROM s
         UNION ALL SELECT 'stops', 5, 'expect_column_values_to_be_unique', 'stop_id', NULL, NULL,
                   COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM s GROUP BY stop_id HAVING COUNT(*) > 1)), 0)
         UNION ALL SELECT 'stops', 6, 'expect_column_values_to_be_between', 'stop_lat', 43.0, 44.5,
                   COUNT(*) FILTER (WHERE stop_lat < 43.0 OR stop_lat > 44.5) FROM s
         UNION ALL SELECT 'stops', 7, 'expect_column_values_to_be_between', 'stop_lon', -80.0, -78.0,
                   COUNT(*) FILTER (WHERE stop_lon < -80.0 OR stop_lon > -78.0) FROM s
         UNION ALL SELECT 'stops', 8, 'expect_table_row_count_to_be_between', NULL, 5000, 20000, COUNT(*) FROM s
         UNION ALL SELECT 'trips', 1, 'expect_column_values_to_not_be_null', 'trip_id', NULL, NULL, COUNT(*) FILTER (WHERE trip_id IS NULL) FROM t
         UNION ALL SELECT 'trips', 2, 'expect_column_values_to_not_be_null', 'route_id', NULL, NULL, COUNT(*) FILTER (WHERE route_id IS NULL) FROM t
         UNION ALL SELECT 'trips', 3, 'expect_column_values_to_be_unique', 'trip_id', NULL, NULL,
                   COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM t GROUP BY trip_id HAVING COUNT(*) > 1)), 0)
         UNION ALL SELECT 'trips', 4, 'expect_column_values_to_be_in_set', 'direction_id', NULL, NULL,
                   COUNT(*) FILTER (WHERE direction_id IS NOT NULL AND direction_id NOT IN ('0', '1')) FROM t
         UNION ALL SELECT 'trips', 5, 'expect_table_row_count_to_be_between', NULL, 50000, 500000, COUNT(*) FROM t
         UNION ALL SELECT 'busiest_routes', 1, 'expect_column_values_to_not_be_null', 'route_short_name', NULL, NULL,
                   COUNT(*) FILTER (WHERE route_short_name IS NULL) FROM busiest
         UNION ALL SELECT 'busiest_routes', 2, 'expect_column_values_to_not_be_null', 'total_trips', NULL, NULL,
                   COUNT(*) FILTER (WHERE total_trips IS NULL) FROM busiest
         UNION ALL SELECT 'busiest_routes', 3, 'expect_column_values_to_not_be_null', 'unique_stops', NULL, NULL,
                   COUNT(*) FILTER (WHERE unique_stops IS NULL) FROM busiest
         UNION ALL SELECT 'busiest_routes', 4, 'expect_column_values_to_be_between', 'total_trips', 1, 10000,
                   COUNT(*) FILTER (WHERE total_trips < 1 OR total_trips > 10000) FROM busiest
         UNION ALL SELECT 'busiest_routes', 5, 'expect_column_values_to_be_between', 'avg_stops_per_trip', 1, 200,
                   COUNT(*) FILTER (WHERE avg_stops_per_trip < 1 OR avg_stops_per_trip > 200) FROM busiest),
     evaluated AS (
         SELECT *, CASE WHEN check_type = 'expect_table_row_count_to_be_between'
                        THEN observed BETWEEN min_value AND max_value
                        ELSE observed = 0 END AS success
         FROM checks)
