-- The records of all four tables, with the JSON object that each value begins with, if any.
SELECT * EXCLUDE (candidate),
  CASE WHEN json_valid(candidate) THEN candidate::JSON END AS doc,
  {'time': epoch_us(msg_time), 'part': msg_partition, 'offset': msg_offset} AS record,
  floor(epoch(msg_time))::BIGINT AS msg_second
FROM (
  SELECT *, regexp_extract(try(decode(msg_value)), '(?s)^\s*\{.*\}') AS candidate
  FROM (
    SELECT 'vehicle_frames' AS feed, * FROM vehicle_frames
    UNION ALL SELECT 'trip_frames', * FROM trip_frames
    UNION ALL SELECT 'alert_frames', * FROM alert_frames
    UNION ALL SELECT 'weather_frames', * FROM weather_frames
  )
)
