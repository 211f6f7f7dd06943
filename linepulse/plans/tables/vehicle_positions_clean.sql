-- uses: positions
SELECT operator, vehicle_id, tsi AS timestamp_int, to_timestamp(tsi) AS event_time, event_day,
  route_id, direction, operating_day, start_time,
  if(located, lat, NULL) AS latitude, if(located, long, NULL) AS longitude,
  spd AS speed, acc AS acceleration, occu AS occupancy, lateness,
  CASE drst WHEN 1 THEN true WHEN 0 THEN false END AS doors_open, copies
FROM positions
