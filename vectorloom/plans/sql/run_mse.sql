SELECT run_id, avg(power(CAST(predicted_trip_type AS DOUBLE) - trip_type, 2)) AS mse
FROM trip_scores GROUP BY run_id
