SELECT feed, fetch_day, kind, count(*) AS entities, count(DISTINCT poll_id) AS polls,
  kind IN ('trip-updates', 'service-alerts') AND kind <> feed AS misplaced
FROM (
  SELECT feed, poll_id, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
    CASE
      WHEN is_deleted THEN 'deleted'
      WHEN trip_update IS NOT NULL THEN 'trip-updates'
      WHEN alert IS NOT NULL THEN 'service-alerts'
      ELSE 'empty'
    END AS kind
  FROM feed_entities
)
GROUP BY ALL
