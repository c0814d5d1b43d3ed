with r as (
  select *, route_id is null or route_short_name is null or route_long_name is null as missing from raw_routes
), s as (
  select *, stop_id is null or stop_name is null or stop_lat is null or stop_lon is null as missing from raw_stops
), t as (
  select *, trip_id is null or route_id is null as missing,
    route_id in (select route_id from r where not missing) as found from raw_trips
), c as (
  select *, trip_id is null or stop_id is null or stop_sequence is null as missing,
    trip_id in (select trip_id from t where not missing and found)
      and stop_id in (select stop_id from s where not missing) as found from raw_stop_times
), judged as (
  select 'routes' as table_name, missing, true as found, row_number() over (partition by missing, route_id) as place from r
  union all
  select 'stops', missing, true, row_number() over (partition by missing, stop_id) from s
  union all
  select 'trips', missing, found, row_number() over (partition by missing, found, trip_id) from t
  union all
  select 'stop_times', missing, found,
    row_number() over (partition by missing, found, trip_id, arrival_time, departure_time, stop_id, stop_sequence) from c
)
select table_name,
  case when missing then 'null' when not found then 'orphan' when place > 1 then 'repeat' else 'kept' end as outcome,
  count(*) as rows
from judged group by all
