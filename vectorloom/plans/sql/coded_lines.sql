SELECT * FROM trip_lines WHERE fineline_number IS NOT NULL AND fineline_number <> 0
