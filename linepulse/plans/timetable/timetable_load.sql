-- uses: timed_stops
SELECT trip_key, stop_sequence, trip_id, start_date, route_id, stop_id, scheduled_arrival,
  scheduled_departure,
  CASE WHEN trip_id IS NULL THEN 'no_trip'
    WHEN stop_id IS NULL OR stop_id NOT IN (SELECT stop_id FROM transit_stops) THEN 'unknown_stop'
    WHEN scheduled_arrival IS NULL THEN 'no_time'
    WHEN scheduled_departure < scheduled_arrival
      OR scheduled_arrival < lag(scheduled_departure IGNORE NULLS)
        OVER (PARTITION BY trip_key ORDER BY stop_sequence) THEN 'backwards'
  END AS fault
FROM timed_stops
