with visits as (select visit_number, max(trip_type) as trip_type, count(*) as runs from trip_scores group by all),
listed as (select visit_number, unnest(probabilities) as c from trip_scores),
classes as (select visit_number, c.trip_type as class, sum(c.p) / any_value(runs) as p from listed join visits using (visit_number) group by visit_number, c.trip_type),
likeliest as (select visit_number, max(p) as most from classes group by all)
select v.visit_number, v.trip_type,
       (select min(class) from classes c join likeliest m using (visit_number) where c.visit_number = v.visit_number and c.p >= m.most - 1e-12) as predicted_trip_type,
       coalesce((select p from classes c where c.visit_number = v.visit_number and c.class = v.trip_type), 0) as p_true
from visits v
