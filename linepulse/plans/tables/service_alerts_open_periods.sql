-- uses: alert_versions
SELECT msg_partition, msg_offset, period_no::INT AS period_no, entity_no::INT AS entity_no,
  to_timestamp(periods[period_no].start) AS active_start,
  to_timestamp(periods[period_no].until) AS active_end,
  active_start IS NULL AND active_end IS NULL AS always_active,
  unnest(entities[entity_no]), header_text, description_text
FROM (
  SELECT *, unnest(generate_series(least(len(entities), 1), len(entities))) AS entity_no
  FROM (
    SELECT *, unnest(generate_series(least(len(periods), 1), len(periods))) AS period_no
    FROM alert_versions
  )
)
