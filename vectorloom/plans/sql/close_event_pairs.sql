with placed as (select distinct event_id, user_id, ts, event_type from events where user_id is not null and ts is not null)
select a.user_id, a.event_id as first_id, a.ts as first_ts, a.event_type as first_type,
       b.event_id as second_id, b.ts as second_ts, b.event_type as second_type
from placed a join placed b on a.user_id = b.user_id and a.event_id <> b.event_id
where b.ts - a.ts between interval 0 minutes and interval 10 minutes and (a.ts < b.ts or a.event_id < b.event_id)
