-- uses: calls
-- Every arrival of a train or bus with every departure of the other mode at its station.
SELECT a.trip_id, a.start_date, a.stop_id, a.station_id, a.arrival_time,
  a.transport_mode AS from_mode, a.route_id AS from_route, d.route_id AS to_route,
  [d.trip_id, d.start_date, d.stop_id] AS onward_call, d.departure_time - a.arrival_time AS gap,
  d.planned_departure - a.planned_arrival AS planned_gap
FROM calls a JOIN calls d USING (station_id)
WHERE a.call_no > 1 AND d.call_no < d.trip_calls AND a.transport_mode <> d.transport_mode
  AND a.transport_mode IN ('train', 'bus') AND d.transport_mode IN ('train', 'bus')
