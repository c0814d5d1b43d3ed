SELECT stop_id, COUNT(*) AS n_records
FROM raw_stops
WHERE stop_id IS NOT NULL
GROUP BY stop_id
HAVING COUNT(*) > 1
