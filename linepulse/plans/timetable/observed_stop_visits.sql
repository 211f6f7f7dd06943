-- uses: runs, timed_stops
WITH due AS (
  SELECT *
  FROM (
    SELECT operator, vehicle_id, run, arg_min(trip_key, trip_id) AS trip_key
    FROM runs JOIN planned_trips ON run[3:] = service
    GROUP BY ALL
  )
  JOIN timed_stops USING (trip_key)
  WHERE scheduled_arrival IS NOT NULL
), nearest AS (
  SELECT run, stop_sequence, tsi, drst, 2 * 6371000 * asin(sqrt(least(1,
    sin(radians(stop_lat - lat) / 2) ^ 2
      + cos(radians(lat)) * cos(radians(stop_lat)) * sin(radians(stop_lon - long) / 2) ^ 2))) AS metres
  FROM positions JOIN due USING (run) JOIN transit_stops USING (stop_id)
  WHERE located AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat <> 0 OR stop_lon <> 0)
  QUALIFY metres <= 50 AND 1 = row_number() OVER (
    PARTITION BY run, tsi ORDER BY metres, abs(scheduled_arrival - tsi), stop_sequence)
)
SELECT operator, vehicle_id, trip_id, start_date, stop_sequence, stop_id, scheduled_arrival,
  count(tsi) AS positions, min(tsi) AS reached_at, max(tsi) AS left_at,
  min(tsi - scheduled_arrival) AS arrival_delay, coalesce(bool_or(drst = 1), false) AS doors_opened
FROM due LEFT JOIN nearest USING (run, stop_sequence)
GROUP BY ALL
