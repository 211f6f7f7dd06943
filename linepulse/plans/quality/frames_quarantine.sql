-- uses: decoded_vehicles, decoded_trips, decoded_alerts, flat_weather
SELECT feed, msg_partition, msg_offset,
  CASE
    WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
    WHEN doc IS NULL THEN 'malformed'
    WHEN bad_message THEN 'bad_message'
    WHEN identified IS NOT TRUE THEN 'no_identity'
    WHEN bare THEN 'no_elements'
  END AS reason,
  coalesce(octet_length(msg_value), 0)::INT AS value_bytes
FROM all_records
JOIN (
  SELECT feed, record, message IS NULL AS bad_message,
    oper IS NOT NULL AND veh IS NOT NULL AND tsi BETWEEN 1 AND 4102444799 AS identified,
    false AS bare
  FROM decoded_vehicles WHERE feed = 'vehicle_frames'
  UNION ALL
  SELECT 'trip_frames', record, false, trip_id <> '' AND start_date <> '', updates = []
  FROM decoded_trips
  UNION ALL
  SELECT 'alert_frames', record, false, header_text <> '' OR description_text <> '',
    periods = [] OR entities = []
  FROM decoded_alerts
  UNION ALL
  SELECT feed, record, false, site_id IS NOT NULL AND timestamp BETWEEN 1 AND 4102444799, false
  FROM flat_weather WHERE feed = 'weather_frames'
) USING (feed, record)
WHERE reason IS NOT NULL
