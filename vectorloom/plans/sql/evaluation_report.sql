WITH p AS (
    SELECT run_id, trip_type, predicted_trip_type,
           coalesce(list_extract(list_transform(list_filter(probabilities, lambda e: e.trip_type = trip_type), lambda e: e.p), 1), 0.0) AS p
    FROM trip_scores
)
SELECT run_id,
       avg(CASE WHEN p <= 0 THEN 'inf'::DOUBLE ELSE -ln(p) END) AS log_loss,
       count(*) FILTER (WHERE predicted_trip_type = trip_type) / count(*) AS accuracy,
       count(*) AS rows
FROM p GROUP BY run_id
