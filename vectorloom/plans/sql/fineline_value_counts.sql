SELECT fineline_number, count(*) AS count FROM trip_lines GROUP BY fineline_number
