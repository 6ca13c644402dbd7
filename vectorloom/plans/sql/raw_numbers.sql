WITH lines AS (
    SELECT line_no, regexp_replace(line, '\r$', '') AS line FROM trip_csv_lines
), parts AS (
    SELECT line_no,
           regexp_extract(line,
               '^((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*),((?:[^,"]|"[^"]*")*)$',
               ['f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7']) AS f
    FROM lines
    WHERE regexp_full_match(line, '(?s)(?:[^,"]|"[^"]*")*(?:,(?:[^,"]|"[^"]*")*){6}')
), fields AS (
    SELECT line_no,
           CASE WHEN length(f.f1) >= 2 AND f.f1 LIKE '"%"' THEN substr(f.f1, 2, length(f.f1) - 2) ELSE f.f1 END AS TripType,
           CASE WHEN length(f.f2) >= 2 AND f.f2 LIKE '"%"' THEN substr(f.f2, 2, length(f.f2) - 2) ELSE f.f2 END AS VisitNumber,
           CASE WHEN length(f.f3) >= 2 AND f.f3 LIKE '"%"' THEN substr(f.f3, 2, length(f.f3) - 2) ELSE f.f3 END AS Weekday,
           CASE WHEN length(f.f4) >= 2 AND f.f4 LIKE '"%"' THEN substr(f.f4, 2, length(f.f4) - 2) ELSE f.f4 END AS Upc,
           CASE WHEN length(f.f5) >= 2 AND f.f5 LIKE '"%"' THEN substr(f.f5, 2, length(f.f5) - 2) ELSE f.f5 END AS ScanCount,
           CASE WHEN length(f.f6) >= 2 AND f.f6 LIKE '"%"' THEN substr(f.f6, 2, length(f.f6) - 2) ELSE f.f6 END AS DepartmentDescription,
           CASE WHEN length(f.f7) >= 2 AND f.f7 LIKE '"%"' THEN substr(f.f7, 2, length(f.f7) - 2) ELSE f.f7 END AS FinelineNumber
    FROM parts
)
SELECT line_no,
       CASE WHEN regexp_full_match(regexp_replace(VisitNumber, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(VisitNumber, '^\s+|\s+$', '', 'g') AS BIGINT) END AS visit_number,
       CASE WHEN regexp_full_match(regexp_replace(ScanCount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(ScanCount, '^\s+|\s+$', '', 'g') AS INTEGER) END AS scan_count,
       CASE WHEN regexp_full_match(regexp_replace(FinelineNumber, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(regexp_replace(FinelineNumber, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS fineline
FROM fields WHERE TripType <> 'TripType'
