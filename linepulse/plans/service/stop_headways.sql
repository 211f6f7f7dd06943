-- uses: calls
SELECT route_id, stop_id, count(*) AS headways, avg(gap) AS mean_headway, max(gap) AS max_headway,
  count(*) FILTER (gap < 120) AS bunched, sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait
FROM (
  SELECT *, departure_time
    - lag(departure_time) OVER (PARTITION BY route_id, stop_id ORDER BY departure_time) AS gap
  FROM calls
  WHERE route_id IS NOT NULL
)
WHERE gap <= 3600
GROUP BY ALL
