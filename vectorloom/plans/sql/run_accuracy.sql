SELECT run_id, count(*) FILTER (WHERE predicted_trip_type = trip_type) / count(*) AS accuracy
FROM trip_scores GROUP BY run_id
