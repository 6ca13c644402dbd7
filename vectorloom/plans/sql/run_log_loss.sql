WITH p AS (
    SELECT run_id,
           coalesce(list_extract(list_transform(list_filter(probabilities, lambda e: e.trip_type = trip_type), lambda e: e.p), 1), 0.0) AS p
    FROM trip_scores
)
SELECT run_id,
       avg(CASE WHEN p <= 0 THEN 'inf'::DOUBLE ELSE -ln(p) END) AS log_loss,
       avg(-ln(least(greatest(p, 1e-15), 1 - 1e-15))) AS log_loss_clipped
FROM p GROUP BY run_id
