-- uses: decoded_vehicles
SELECT feed, topic, msg_partition, msg_offset, msg_second,
  desi AS destination, dir AS direction, oper AS operator, veh AS vehicle_id, tst AS timestamp,
  tsi AS timestamp_int, spd AS speed, hdg AS heading, lat AS latitude, long AS longitude,
  acc AS acceleration, dl AS delay, odo AS odometer, drst AS drst_status, oday AS operating_day,
  jrn AS journey_number, line AS line_number, start AS start_time, loc AS location_source,
  route AS route_id, occu AS occupancy
FROM decoded_vehicles
