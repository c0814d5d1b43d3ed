WITH r AS (SELECT route_id FROM raw_routes WHERE route_id IS NOT NULL),
     t AS (SELECT trip_id, route_id FROM raw_trips WHERE trip_id IS NOT NULL)
SELECT r.route_id,
       COUNT(DISTINCT t.trip_id) AS trips,
       NULLIF(COUNT(DISTINCT t.trip_id), 0) AS divisor
FROM r
LEFT JOIN t ON t.route_id = r.route_id
GROUP BY r.route_id
