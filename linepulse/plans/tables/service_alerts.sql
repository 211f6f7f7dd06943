-- uses: decoded_alerts
SELECT
  if(start >= 253402300800, '+', '') || make_timestamp(start * 1000000)::TEXT AS active_start,
  if(until >= 253402300800, '+', '') || make_timestamp(until * 1000000)::TEXT AS active_end,
  coalesce(COLUMNS('_id$'), 'N/A'),
  coalesce(header_text, 'No Header') AS header_text,
  coalesce(description_text, 'No Description') AS description_text
FROM (
  SELECT *, unnest(entities, recursive := true)
  FROM (SELECT *, unnest(periods, recursive := true) FROM decoded_alerts)
)
