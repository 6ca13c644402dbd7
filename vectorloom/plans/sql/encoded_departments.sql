WITH dictionary AS (
    SELECT department_description,
           CAST(row_number() OVER (ORDER BY department_description) AS INTEGER) AS ordinal
    FROM (SELECT DISTINCT department_description FROM trip_lines WHERE department_description IS NOT NULL)
)
SELECT t.visit_number, t.department_description, t.scan_count, d.ordinal
FROM trip_lines t JOIN dictionary d ON t.department_description = d.department_description
