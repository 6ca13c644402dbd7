-- Typed rows of the raw export: fields trimmed, enclosing quotes removed,
-- header lines dropped, invalid lines left out.
WITH lines AS (
    SELECT line_no, regexp_replace(line, '\r$', '') AS line FROM trip_csv_lines
), parts AS (
    SELECT line_no,
           regexp_extract(line,
               '^((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*)$',
               ['f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7']) AS f
    FROM lines
    WHERE regexp_full_match(line, '(?s)(?:[^,"]|"[^"]*")*(?:,(?:[^,"]|"[^"]*")*){6}')
), trimmed AS (
    SELECT line_no,
           regexp_replace(f.f1, '^\s+|\s+$', '', 'g') AS t1,
           regexp_replace(f.f2, '^\s+|\s+$', '', 'g') AS t2,
           regexp_replace(f.f3, '^\s+|\s+$', '', 'g') AS t3,
           regexp_replace(f.f4, '^\s+|\s+$', '', 'g') AS t4,
           regexp_replace(f.f5, '^\s+|\s+$', '', 'g') AS t5,
           regexp_replace(f.f6, '^\s+|\s+$', '', 'g') AS t6,
           regexp_replace(f.f7, '^\s+|\s+$', '', 'g') AS t7
    FROM parts
), fields AS (
    SELECT line_no,
           CASE WHEN length(t1) >= 2 AND t1 LIKE '"%"' THEN substr(t1, 2, length(t1) - 2) ELSE t1 END AS g1,
           CASE WHEN length(t2) >= 2 AND t2 LIKE '"%"' THEN substr(t2, 2, length(t2) - 2) ELSE t2 END AS g2,
           CASE WHEN length(t3) >= 2 AND t3 LIKE '"%"' THEN substr(t3, 2, length(t3) - 2) ELSE t3 END AS g3,
           CASE WHEN length(t4) >= 2 AND t4 LIKE '"%"' THEN substr(t4, 2, length(t4) - 2) ELSE t4 END AS g4,
           CASE WHEN length(t5) >= 2 AND t5 LIKE '"%"' THEN substr(t5, 2, length(t5) - 2) ELSE t5 END AS g5,
           CASE WHEN length(t6) >= 2 AND t6 LIKE '"%"' THEN substr(t6, 2, length(t6) - 2) ELSE t6 END AS g6,
           CASE WHEN length(t7) >= 2 AND t7 LIKE '"%"' THEN substr(t7, 2, length(t7) - 2) ELSE t7 END AS g7
    FROM trimmed
), typed AS (
    SELECT line_no, g1, g2, g3, g4, g5, g6, g7,
           CASE WHEN regexp_full_match(g1, '[+-]?[0-9]+') THEN TRY_CAST(g1 AS INTEGER) END AS trip_type,
           CASE WHEN regexp_full_match(g2, '[+-]?[0-9]+') THEN TRY_CAST(g2 AS BIGINT) END AS visit_number,
           CASE WHEN regexp_full_match(g5, '[+-]?[0-9]+') THEN TRY_CAST(g5 AS INTEGER) END AS scan_count,
           CASE WHEN regexp_full_match(g4, '[+-]?[0-9]+') THEN TRY_CAST(g4 AS BIGINT) END AS upc,
           CASE WHEN regexp_full_match(g7, '[+-]?[0-9]+') THEN TRY_CAST(g7 AS INTEGER) END AS fineline_number
    FROM fields
)
SELECT line_no, trip_type, visit_number, g3 AS weekday, upc, scan_count, g6 AS department_description, fineline_number
FROM typed
WHERE g1 <> 'TripType'
  AND trip_type IS NOT NULL AND visit_number IS NOT NULL AND scan_count IS NOT NULL
  AND (upc IS NOT NULL OR g4 = '' OR g4 = 'NA')
  AND (fineline_number IS NOT NULL OR g7 = '' OR g7 = 'NA')
