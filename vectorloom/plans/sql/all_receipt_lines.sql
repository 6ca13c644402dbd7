SELECT visit_number, weekday, upc, scan_count, department_description, fineline_number FROM trip_lines
UNION ALL
SELECT visit_number, weekday, upc, scan_count, department_description, fineline_number FROM trip_lines_unlabelled
