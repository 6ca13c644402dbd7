with known_all as (select c as column_name, case c when 'weekday' then weekday when 'upc' then upc::varchar when 'scan_count' then scan_count::varchar
                when 'department_description' then department_description else fineline_number::varchar end as v
              from trip_lines, unnest(['weekday', 'upc', 'scan_count', 'department_description', 'fineline_number']) as u(c)),
new_all as (select c as column_name, case c when 'weekday' then weekday when 'upc' then upc::varchar when 'scan_count' then scan_count::varchar
                when 'department_description' then department_description else fineline_number::varchar end as v
            from trip_lines_unlabelled, unnest(['weekday', 'upc', 'scan_count', 'department_description', 'fineline_number']) as u(c)),
counts as (select column_name, v, sum(k) as k, sum(n) as n
           from (select column_name, v, 1 as k, 0 as n from known_all union all select column_name, v, 0, 1 from new_all) group by all),
sizes as (select (select count(*) from trip_lines) as known_rows, (select count(*) from trip_lines_unlabelled) as new_rows)
select column_name, sum(abs(k / known_rows - n / new_rows)) / 2 as distance, count(*) filter (k = 0) as new_values,
       coalesce(sum(n) filter (k = 0), 0) / any_value(new_rows) as new_line_share
from counts, sizes group by column_name
