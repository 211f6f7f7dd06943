-- uses: positions, predictions
SELECT operator, vehicle_id, tsi AS timestamp_int, any_value(trip_id) AS trip_id,
  first(stop_id ORDER BY arrival_time, stop_id) FILTER (arrival_time > tsi) AS next_stop_id,
  min(arrival_time) FILTER (arrival_time > tsi) AS next_arrival
FROM (
  SELECT operator, vehicle_id, tsi, trip_id, stop_id, arrival_time
  FROM positions v
  LEFT JOIN predictions t ON t.route_id = v.route_id AND t.start_minute = v.start_time
    AND t.start_date = replace(v.operating_day, '-', '') AND t.msg_second BETWEEN tsi - 600 AND tsi
  WHERE run IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY operator, vehicle_id, tsi ORDER BY t.record DESC) = 1
)
GROUP BY ALL
