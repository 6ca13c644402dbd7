-- A line forms seven fields when, after losing a trailing carriage return,
-- it is seven comma-separated runs of non-quote characters and quoted
-- segments (so commas inside quotes do not split and quotes balance).
SELECT count(*) FILTER (
           WHERE regexp_full_match(
               regexp_replace(line, '\r$', ''),
               '(?s)(?:[^,"]|"[^"]*")*(?:,(?:[^,"]|"[^"]*")*){6}')
       ) AS valid,
       count(*) AS total
FROM trip_csv_lines
