SELECT visit_number, weekday, upc, scan_count, department_description, fineline_number, CAST(-1 AS INTEGER) AS trip_type
FROM trip_lines_unlabelled
