-- after calls.part.sql
     calls AS (SELECT trip_id, stop_id, route_id, direction_id, service_id, COALESCE(arr, dep) // 3600 AS hour FROM clock JOIN lines USING (trip_id))
SELECT concat_ws(',', CASE WHEN GROUPING(route_id) = 0 THEN 'route_id' END, CASE WHEN GROUPING(direction_id) = 0 THEN 'direction_id' END,
                 CASE WHEN GROUPING(service_id) = 0 THEN 'service_id' END, CASE WHEN GROUPING(hour) = 0 THEN 'hour' END) AS grouped_by,
       route_id, direction_id, service_id, hour, COUNT(DISTINCT trip_id) AS trips, COUNT(DISTINCT stop_id) AS stops
FROM calls
GROUP BY CUBE (route_id, direction_id, service_id, hour)
