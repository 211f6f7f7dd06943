SELECT feed, fetch_day, count(*) AS polls,
  count(*) FILTER (succeeded IS NULL) AS unanswered,
  count(*) FILTER (NOT succeeded) AS refused,
  count(*) FILTER (succeeded AND body = previous) AS unchanged,
  coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes
FROM (
  SELECT *, DATE '1970-01-01' + floor(epoch(fetched_at) / 86400)::INT AS fetch_day,
    lag(body) OVER (PARTITION BY feed, place, succeeded ORDER BY fetched_at, poll_id) AS previous
  FROM (
    SELECT feed, NULL AS place, fetched_at, poll_id, http_status < 400 AS succeeded, body
    FROM feed_polls
    UNION ALL
    SELECT 'weather-data', [lat, lon], fetched_at, poll_id, http_status = 200, encode(body)
    FROM weather_polls
  )
)
GROUP BY ALL
