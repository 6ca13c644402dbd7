SELECT coalesce(run_id, 'null') || ', ' || coalesce(CAST(visit_number AS VARCHAR), 'null') || ', '
       || coalesce(CAST(trip_type AS VARCHAR), 'null') || ', ' || coalesce(CAST(predicted_trip_type AS VARCHAR), 'null') AS value
FROM trip_scores
