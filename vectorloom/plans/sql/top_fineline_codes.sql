SELECT fineline_number, count(*) AS count
FROM (SELECT fineline_number FROM trip_lines UNION ALL SELECT fineline_number FROM trip_lines_unlabelled)
GROUP BY fineline_number
ORDER BY count DESC, fineline_number ASC NULLS FIRST
LIMIT 20
