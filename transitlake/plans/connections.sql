-- after calls.part.sql
     runs AS (SELECT DISTINCT trip_id, route_id, service_id FROM lines),
     calls AS (SELECT c.*, runs.route_id, runs.service_id FROM (SELECT DISTINCT * FROM clock) c JOIN runs USING (trip_id)),
     arrivals AS (SELECT row_number() OVER () AS id, * FROM calls WHERE arr IS NOT NULL),
     onward AS (
         SELECT a.id, COUNT(*) AS n
         FROM arrivals a JOIN calls d
           ON a.stop_id = d.stop_id AND a.service_id IS NOT DISTINCT FROM d.service_id AND d.dep BETWEEN a.arr + 120 AND a.arr + 480
         WHERE a.route_id IS DISTINCT FROM d.route_id
         GROUP BY a.id)
SELECT stop_id, route_id, service_id, COUNT(*) AS arrivals, COUNT(n) AS connected, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS choices
FROM arrivals LEFT JOIN onward USING (id)
GROUP BY stop_id, route_id, service_id
