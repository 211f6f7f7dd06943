-- uses: predictions
SELECT c.*, coalesce(nullif(s.parent_station, ''), c.stop_id) AS station_id,
  coalesce(nullif(r.transport_mode, ''), 'unknown') AS transport_mode,
  row_number() OVER (trip ORDER BY arrival_time, c.stop_id) AS call_no,
  count(*) OVER trip AS trip_calls
FROM (
  SELECT *, count(*) OVER same_stop AS predictions,
    first_value(arrival_time) OVER (same_stop ORDER BY record) AS planned_arrival,
    first_value(departure_time) OVER (same_stop ORDER BY record) AS planned_departure,
    first_value(msg_second) OVER (same_stop ORDER BY record) AS announced_at
  FROM predictions
  WINDOW same_stop AS (PARTITION BY trip_id, start_date, stop_id)
  QUALIFY row_number() OVER (same_stop ORDER BY record DESC) = 1
) c
LEFT JOIN transit_stops s ON s.stop_id = c.stop_id
LEFT JOIN transit_routes r ON r.route_id = c.route_id
WINDOW trip AS (PARTITION BY trip_id, start_date)
