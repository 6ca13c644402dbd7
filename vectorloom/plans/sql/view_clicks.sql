select distinct v.user_id, v.event_id as view_id, v.ts as view_ts, c.event_id as click_id, c.ts as click_ts
from events v join events c on v.user_id = c.user_id and c.ts > v.ts and c.ts <= v.ts + interval 24 hours
where v.event_type = 'view' and c.event_type = 'click'
