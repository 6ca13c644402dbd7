SELECT trip_type, visit_number, weekday, upc, scan_count, department_description, fineline_number FROM trip_lines
