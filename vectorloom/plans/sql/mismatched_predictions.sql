SELECT run_id, visit_number, trip_type, predicted_trip_type FROM trip_scores WHERE predicted_trip_type <> trip_type
