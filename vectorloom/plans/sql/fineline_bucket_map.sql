WITH counts AS (
    SELECT fineline_number, count(*) AS count
    FROM (SELECT fineline_number FROM trip_lines UNION ALL SELECT fineline_number FROM trip_lines_unlabelled)
    WHERE fineline_number IS NOT NULL AND fineline_number <> 0
    GROUP BY fineline_number
)
SELECT fineline_number,
       CASE
           WHEN count < 500 THEN 0.0::DOUBLE WHEN count < 1000 THEN 1.0::DOUBLE WHEN count < 1001 THEN 2.0::DOUBLE
           WHEN count < 2001 THEN 3.0::DOUBLE WHEN count < 3001 THEN 4.0::DOUBLE WHEN count < 4001 THEN 5.0::DOUBLE
           WHEN count < 5001 THEN 6.0::DOUBLE WHEN count < 7001 THEN 7.0::DOUBLE WHEN count < 11000 THEN 8.0::DOUBLE
           WHEN count < 17000 THEN 9.0::DOUBLE ELSE 10.0::DOUBLE
       END AS buck_count
FROM counts
