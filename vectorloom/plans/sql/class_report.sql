WITH classes AS (
    SELECT run_id, trip_type FROM trip_scores
    UNION
    SELECT run_id, predicted_trip_type FROM trip_scores
),
counts AS (
    SELECT
        c.run_id,
        c.trip_type,
        count(*) FILTER (s.trip_type = c.trip_type) AS visits,
        count(*) FILTER (s.predicted_trip_type = c.trip_type) AS predicted,
        count(*) FILTER (s.trip_type = c.trip_type AND s.predicted_trip_type = c.trip_type) AS hits
    FROM classes c
    JOIN trip_scores s ON s.run_id = c.run_id
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN predicted > 0 THEN hits / predicted END AS precision,
    CASE WHEN visits > 0 THEN hits / visits END AS recall,
    2 * hits / (visits + predicted) AS f_measure
FROM counts
