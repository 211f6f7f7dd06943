-- uses: decoded_vehicles
SELECT feed, key_path, count(*) AS records, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (
  SELECT feed, msg_time, unnest(json_keys(doc)) AS key_path
  FROM all_records WHERE feed <> 'vehicle_frames'
  UNION ALL
  SELECT feed, msg_time, unnest(list_distinct(
    list_concat(json_keys(message), ['VP.' || name FOR name IN json_keys(message, '$.VP')])))
  FROM decoded_vehicles WHERE feed = 'vehicle_frames'
)
WHERE NOT regexp_full_match(key_path, CASE feed
  WHEN 'vehicle_frames' THEN 'VP|VP\.(desi|dir|oper|veh|tst|tsi|spd|hdg|lat|long|acc|dl|odo|drst'
    || '|oday|jrn|line|start|loc|stop|route|occu)'
  WHEN 'trip_frames' THEN 'trip_id|route_id|start_time|start_date|stop_time_updates'
  WHEN 'alert_frames' THEN 'active_period|informed_entity|header_text|description_text'
  ELSE 'coord|weather|base|main|visibility|wind|clouds|dt|sys|timezone|id|name|cod'
END)
GROUP BY ALL
