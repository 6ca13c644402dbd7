SELECT * FROM trip_lines WHERE department_description <> 'NULL'
