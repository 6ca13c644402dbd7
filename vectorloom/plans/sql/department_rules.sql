-- Sets grow by one department at a time; a set is a sorted list.
with recursive bought as (
  select visit_number, department_description as d from trip_lines where scan_count > 0 and department_description <> 'NULL'
  union
  select visit_number, department_description from trip_lines_unlabelled where scan_count > 0 and department_description <> 'NULL'),
size as (select count(distinct visit_number) as n from bought),
sets(items, last, visits) as (
  select [d], d, list(visit_number) from bought group by d having 100 * count(*) >= (select n from size)
  union all
  select list_append(s.items, f.d), f.d, list_intersect(s.visits, f.visits)
  from sets s join (select d, list(visit_number) as visits from bought group by d having 100 * count(*) >= (select n from size)) f on f.d > s.last
  where 100 * len(list_intersect(s.visits, f.visits)) >= (select n from size)),
counted as (select items, len(visits) as visits from sets),
rules as (select items, visits, unnest(items) as consequent from counted where len(items) > 1)
select list_filter(r.items, lambda x: x <> r.consequent)::varchar[] as antecedent, r.consequent, r.visits, r.visits / a.visits as confidence,
       (r.visits / a.visits) / (c.visits / (select n from size)) as lift
from rules r join counted a on a.items = list_filter(r.items, lambda x: x <> r.consequent) join counted c on c.items = [r.consequent]
