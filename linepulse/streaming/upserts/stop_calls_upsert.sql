-- uses: calls
SELECT trip_id, start_date, stop_id, route_id, arrival_time, departure_time, msg_time AS updated_at,
  planned_arrival AS first_arrival_time, predictions
FROM calls
