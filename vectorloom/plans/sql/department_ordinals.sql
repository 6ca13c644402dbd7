SELECT department_description,
       CAST(row_number() OVER (ORDER BY department_description) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT department_description FROM trip_lines WHERE department_description IS NOT NULL)
