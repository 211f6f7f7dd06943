-- uses: all_records
-- Every record read as a vehicle report.
SELECT feed, topic, msg_partition, msg_offset, msg_time, msg_second, record, message,
  COLUMNS('^(desi|dir|tst|oday|start|loc|route)$') ->> '$',
  try_cast(regexp_extract(COLUMNS('^(oper|veh|hdg|dl|drst|jrn|line|occu)$'), '^-?\d+$') AS INT),
  try_cast(regexp_extract(tsi, '^-?\d+$') AS BIGINT) AS tsi,
  try_cast(
    regexp_replace(COLUMNS('^(spd|lat|long|acc|odo)$'), '^"(NaN|-?Infinity)"$', '\1') AS DOUBLE)
FROM (
  SELECT *, unnest(from_json(message -> 'VP', '{
    "desi": "JSON", "dir": "JSON", "oper": "JSON", "veh": "JSON", "tst": "JSON", "tsi": "JSON",
    "spd": "JSON", "hdg": "JSON", "lat": "JSON", "long": "JSON", "acc": "JSON", "dl": "JSON",
    "odo": "JSON", "drst": "JSON", "oday": "JSON", "jrn": "JSON", "line": "JSON", "start": "JSON",
    "loc": "JSON", "route": "JSON", "occu": "JSON"}'))
  FROM (
    SELECT *, regexp_extract(doc ->> 'message', '(?s)^\s*\{.*\}') AS candidate,
      CASE WHEN json_valid(candidate) THEN candidate::JSON END AS message
    FROM all_records
  )
)
