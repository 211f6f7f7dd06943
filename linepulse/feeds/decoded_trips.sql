-- uses: all_records
SELECT msg_partition, msg_offset, msg_time, msg_second, record,
  doc ->> 'trip_id' AS trip_id, doc ->> 'route_id' AS route_id,
  doc ->> 'start_time' AS start_time, doc ->> 'start_date' AS start_date,
  CASE WHEN list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.stop_time_updates[*]')) THEN [
    {
      'stop_id': item ->> 'stop_id',
      'arrival_time': try_cast(regexp_extract(item -> 'arrival_time', '^-?\d+$') AS BIGINT),
      'departure_time': try_cast(regexp_extract(item -> 'departure_time', '^-?\d+$') AS BIGINT)
    } FOR item IN json_extract(doc, '$.stop_time_updates[*]')
  ] ELSE [] END AS updates
FROM all_records
WHERE feed = 'trip_frames'
