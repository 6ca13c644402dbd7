with placed as (select distinct event_id, user_id, ts, event_type from events where user_id is not null and ts is not null),
views as (select user_id, ts, min(event_id) as event_id from placed where event_type = 'view' group by all)
select t.event_id, t.user_id, t.ts, t.event_type, v.event_id as view_id, v.ts as view_ts
from (select * from placed where event_type in ('purchase', 'error')) t
asof left join views v on t.user_id = v.user_id and t.ts > v.ts
