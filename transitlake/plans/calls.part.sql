WITH clock AS (
         SELECT trip_id, stop_id, stop_sequence,
                CASE WHEN regexp_matches(arrival_time, '^\s*\d+:[0-5]\d:[0-5]\d\s*$')
                     THEN CAST(split_part(trim(arrival_time), ':', 1) AS BIGINT) * 3600
                        + CAST(split_part(trim(arrival_time), ':', 2) AS BIGINT) * 60
                        + CAST(split_part(trim(arrival_time), ':', 3) AS BIGINT) END AS arr,
                CASE WHEN regexp_matches(departure_time, '^\s*\d+:[0-5]\d:[0-5]\d\s*$')
                     THEN CAST(split_part(trim(departure_time), ':', 1) AS BIGINT) * 3600
                        + CAST(split_part(trim(departure_time), ':', 2) AS BIGINT) * 60
                        + CAST(split_part(trim(departure_time), ':', 3) AS BIGINT) END AS dep
         FROM raw_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL),
     lines AS (SELECT DISTINCT trip_id, route_id, direction_id, service_id FROM raw_trips WHERE trip_id IS NOT NULL),
