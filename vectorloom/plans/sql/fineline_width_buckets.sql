SELECT fineline_number,
       CASE
           WHEN fineline_number IS NULL THEN NULL
           WHEN fineline_number >= 9900 THEN 33.0::DOUBLE
           ELSE CAST(floor(fineline_number / 300.0) AS DOUBLE)
       END AS bucket
FROM trip_lines
