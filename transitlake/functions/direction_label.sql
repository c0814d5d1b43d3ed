SELECT trip_id, direction_id,
       CASE WHEN direction_id = '0' THEN 'Outbound'
            WHEN direction_id = '1' THEN 'Inbound'
            ELSE 'Unknown' END AS direction_label
FROM raw_trips
WHERE trip_id IS NOT NULL
