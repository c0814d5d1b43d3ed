WITH r AS (SELECT * FROM raw_routes WHERE route_id IS NOT NULL),
     s AS (SELECT * FROM raw_stops WHERE stop_id IS NOT NULL),
     t AS (SELECT * FROM raw_trips WHERE trip_id IS NOT NULL),
     st AS (SELECT * FROM raw_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL),
     clock AS (
         SELECT stop_id,
                CASE WHEN regexp_matches(arrival_time, '^\s*(\d+):([0-5]\d):([0-5]\d)\s*$')
                     THEN CAST(regexp_extract(arrival_time, '^\s*(\d+):([0-5]\d):([0-5]\d)\s*$', 1) AS BIGINT) * 3600
                        + CAST(regexp_extract(arrival_time, '^\s*(\d+):([0-5]\d):([0-5]\d)\s*$', 2) AS BIGINT) * 60
                        + CAST(regexp_extract(arrival_time, '^\s*(\d+):([0-5]\d):([0-5]\d)\s*$', 3) AS BIGINT) END AS arr,
                CASE WHEN regexp_matches(departure_time, '^\s*(\d+):([0-5]\d):([0-5]\d)\s*$')
                     THEN CAST(regexp_extract(departure_time, '^\s*(\d+):([0-5]\d):([0-5]\d)\s*$', 1) AS BIGINT) * 3600
                        + CAST(regexp_extract(departure_time, '^\s*(\d+):([0-5]\d):([0-5]\d)\s*$', 2) AS BIGINT) * 60
                        + CAST(regexp_extract(departure_time, '^\s*(\d+):([0-5]\d):([0-5]\d)\s*$', 3) AS BIGINT) END AS dep
         FROM st),
     spans AS (
         SELECT s.stop_id, MIN(clock.arr) AS first_arrival_s, MAX(clock.dep) AS last_departure_s
         FROM (SELECT DISTINCT stop_id FROM s) s LEFT JOIN clock ON clock.stop_id = s.stop_id
         GROUP BY s.stop_id)
SELECT stop_id, first_arrival_s, last_departure_s,
       CASE WHEN first_arrival_s IS NOT NULL THEN printf('%02d:%02d:%02d', first_arrival_s // 3600,
            (first_arrival_s % 3600) // 60, first_arrival_s % 60) END AS first_arrival,
       CASE WHEN last_departure_s IS NOT NULL THEN printf('%02d:%02d:%02d', last_departure_s // 3600,
            (last_departure_s % 3600) // 60, last_departure_s % 60) END AS last_departure
FROM spans
