WITH confusion AS (
    SELECT run_id, trip_type, predicted_trip_type, count(*) AS n
    FROM trip_scores GROUP BY run_id, trip_type, predicted_trip_type
)
SELECT run_id, sum(n) FILTER (WHERE trip_type = predicted_trip_type) / sum(n) AS f_measure
FROM confusion GROUP BY run_id
