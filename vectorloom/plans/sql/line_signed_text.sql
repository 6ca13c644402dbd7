SELECT visit_number, department_description, scan_count,
       CASE
           WHEN department_description IS NULL THEN NULL
           WHEN scan_count >= 1 THEN left(repeat(department_description || ' ', scan_count),
                                          CAST(scan_count * (length(department_description) + 1) - 1 AS BIGINT))
           WHEN scan_count = 0 THEN department_description
           ELSE '-' || department_description
       END AS text
FROM trip_lines
