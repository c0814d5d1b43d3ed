SELECT trip_id, arrival_time, departure_time, stop_id, stop_sequence, loaded_at
FROM raw_stop_times
