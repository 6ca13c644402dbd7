WITH words AS (
    SELECT visit_number, unnest(string_split(replace(department_description, ',', ''), ' ')) AS word
    FROM trip_lines
    WHERE department_description IS NOT NULL
), bags AS (
    SELECT visit_number, string_agg(word, ' ' ORDER BY word) AS departments
    FROM words WHERE word <> '' GROUP BY visit_number
)
SELECT v.visit_number, coalesce(b.departments, '') AS departments
FROM (SELECT DISTINCT visit_number FROM trip_lines) v
LEFT JOIN bags b ON v.visit_number = b.visit_number
