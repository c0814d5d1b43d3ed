SELECT route_id, route_type,
       CASE route_type
           WHEN '0' THEN 'Tram / Streetcar'
           WHEN '1' THEN 'Subway / Metro'
           WHEN '2' THEN 'Rail'
           WHEN '3' THEN 'Bus'
           WHEN '4' THEN 'Ferry'
           WHEN '5' THEN 'Cable Car'
           WHEN '7' THEN 'Funicular'
           ELSE 'Unknown'
       END AS transit_type
FROM raw_routes
WHERE route_id IS NOT NULL
