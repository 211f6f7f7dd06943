-- uses: all_records
SELECT topic,
  coalesce(lag(msg_second) OVER (PARTITION BY topic ORDER BY msg_second NULLS LAST), begins)
    AS silent_from,
  msg_second AS resumed_at, coalesce(resumed_at, ends) - silent_from AS silent_seconds
FROM (
  SELECT topic, msg_second FROM all_records
  UNION SELECT topic, NULL FROM all_records
  UNION SELECT unnest(['mqtt-data', 'trip-updates', 'service-alerts', 'weather-data']), NULL
), (SELECT min(msg_second) AS begins, max(msg_second) AS ends FROM all_records)
QUALIFY silent_seconds >= 900
