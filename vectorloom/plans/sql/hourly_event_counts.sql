select date_trunc('hour', ts) as hour, event_type, count(distinct event_id) as events from events where ts is not null group by all
