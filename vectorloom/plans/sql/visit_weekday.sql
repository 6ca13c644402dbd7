SELECT visit_number, max(weekday) AS weekday FROM trip_lines GROUP BY visit_number
