-- uses: all_records
SELECT msg_partition, msg_offset, msg_time, record,
  doc ->> 'header_text' AS header_text, doc ->> 'description_text' AS description_text,
  CASE WHEN list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.active_period[*]')) THEN [
    {
      'start': try_cast(regexp_extract(item -> 'start', '^-?\d+$') AS BIGINT),
      'until': try_cast(regexp_extract(item -> 'end', '^-?\d+$') AS BIGINT)
    } FOR item IN json_extract(doc, '$.active_period[*]')
  ] ELSE [] END AS periods,
  CASE WHEN list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.informed_entity[*]')) THEN [
    {
      'agency_id': item ->> 'agency_id',
      'route_id': item ->> 'route_id',
      'stop_id': item ->> 'stop_id'
    } FOR item IN json_extract(doc, '$.informed_entity[*]')
  ] ELSE [] END AS entities
FROM all_records
WHERE feed = 'alert_frames'
