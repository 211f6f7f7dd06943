-- uses: all_records
SELECT msg_partition, msg_offset, levels[7] AS transport_mode,
  try_cast(regexp_extract(levels[8], '^\d{1,9}$') AS INT) AS operator,
  try_cast(regexp_extract(levels[9], '^\d{1,9}$') AS INT) AS vehicle_id,
  levels[10] AS route_id, levels[11] AS direction, levels[12] AS headsign,
  levels[13] AS start_time, levels[14] AS next_stop_id
FROM (
  SELECT *, [nullif(level, '') FOR level IN string_split(doc ->> 'topic', '/')] AS levels
  FROM all_records
  WHERE feed = 'vehicle_frames' AND starts_with(doc ->> 'topic', '/hfp/v2/journey/ongoing/vp/')
)
