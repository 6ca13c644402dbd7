SELECT trip_type, visit_number, weekday, upc, scan_count, department_description, fineline_number
FROM trip_lines
ORDER BY visit_number NULLS FIRST, upc NULLS FIRST, scan_count NULLS FIRST, department_description NULLS FIRST,
         fineline_number NULLS FIRST, weekday NULLS FIRST, trip_type NULLS FIRST
LIMIT 5
