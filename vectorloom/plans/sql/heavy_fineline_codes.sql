WITH lines AS (
    SELECT fineline_number FROM trip_lines WHERE fineline_number IS NOT NULL
    UNION ALL
    SELECT fineline_number FROM trip_lines_unlabelled WHERE fineline_number IS NOT NULL
), counts AS (
    SELECT fineline_number, count(*) AS count FROM lines GROUP BY fineline_number
)
SELECT fineline_number, count FROM counts
WHERE count >= 0.01 * (SELECT count(*) FROM lines)
