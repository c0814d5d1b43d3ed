WITH r AS (SELECT route_id FROM raw_routes WHERE route_id IS NOT NULL),
     t AS (SELECT trip_id, route_id FROM raw_trips WHERE trip_id IS NOT NULL),
     st AS (SELECT trip_id, stop_id FROM raw_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL),
     counts AS (
         SELECT r.route_id, COUNT(st.trip_id) AS e, COUNT(DISTINCT t.trip_id) AS d
         FROM r
         LEFT JOIN t ON t.route_id = r.route_id
         LEFT JOIN st ON st.trip_id = t.trip_id
         GROUP BY r.route_id)
-- half-up rounding to 2 places in integer arithmetic: floor((200 e + d) / 2 d) hundredths
SELECT route_id,
       CAST(CAST((200 * e + d) // NULLIF(2 * d, 0) AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS avg_stops_per_trip
FROM counts
