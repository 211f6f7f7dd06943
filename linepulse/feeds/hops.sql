-- uses: calls
SELECT a.trip_id, a.start_date, a.stop_id, a.route_id, a.call_no, a.departure_time, b.arrival_time,
  a.station_id AS from_station, b.station_id AS to_station,
  b.arrival_time - a.departure_time AS ride
FROM calls a
JOIN calls b ON a.trip_id = b.trip_id AND a.start_date = b.start_date AND b.call_no = a.call_no + 1
WHERE a.station_id <> b.station_id AND b.arrival_time > a.departure_time
