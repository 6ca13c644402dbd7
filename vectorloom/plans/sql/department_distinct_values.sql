SELECT department_description, count(*) OVER () AS n_distinct
FROM (SELECT DISTINCT department_description FROM trip_lines)
