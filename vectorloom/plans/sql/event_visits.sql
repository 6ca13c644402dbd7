with placed as (select * from events where user_id is not null and ts is not null),
gaps as (select *, coalesce(ts - lag(ts) over w >= interval 30 minutes, true) as opens from placed window w as (partition by user_id order by ts)),
visits as (select *, sum(opens::int) over (partition by user_id order by ts range unbounded preceding) as visit from gaps)
select user_id, min(ts) as visit_start, max(ts) as visit_end, count(distinct event_id) as events,
       count(distinct event_id) filter (event_type = 'purchase') as purchases
from visits group by user_id, visit
