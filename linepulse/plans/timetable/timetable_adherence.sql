-- uses: calls, timed_stops
SELECT coalesce(p.trip_id, c.trip_id) AS trip_id, coalesce(p.start_date, c.start_date) AS start_date,
  coalesce(p.stop_id, c.stop_id) AS stop_id, coalesce(visit, 0)::INT AS visit_no,
  if(visit IS NULL, c.route_id, p.route_id) AS route_id, scheduled_departure,
  c.departure_time AS reported_departure, c.arrival_time - scheduled_arrival AS arrival_delay,
  c.departure_time - scheduled_departure AS departure_delay,
  CASE WHEN visit IS NULL THEN 'unscheduled'
    WHEN departure_delay < -60 THEN 'early'
    WHEN departure_delay > 180 THEN 'late'
    WHEN departure_delay IS NOT NULL THEN 'on_time'
    WHEN EXISTS (FROM calls o WHERE o.trip_id = p.trip_id AND o.start_date = p.start_date)
      THEN 'stop_unreported'
    ELSE 'trip_unreported'
  END AS status
FROM (
  SELECT *, row_number() OVER (same_stop ORDER BY stop_sequence) AS visit,
    count(*) OVER same_stop AS visits
  FROM timed_stops
  WHERE scheduled_arrival IS NOT NULL
  WINDOW same_stop AS (PARTITION BY trip_key, stop_id)
) p
FULL JOIN calls c ON c.trip_id = p.trip_id AND c.start_date = p.start_date
  AND c.stop_id = if(visit = visits, p.stop_id, NULL)
