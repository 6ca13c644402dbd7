-- Part of each visit: the first 32 bits of md5('42:' || visit) as a
-- fraction of 2^32, below 0.7 for part 0.
WITH visits AS (
    SELECT DISTINCT visit_number FROM trip_lines WHERE department_description <> 'NULL'
)
SELECT visit_number,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(visit_number AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.7
            THEN 0 ELSE 1 END AS part
FROM visits
