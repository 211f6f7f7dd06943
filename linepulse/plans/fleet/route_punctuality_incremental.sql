-- uses: positions
SELECT route_id, event_day, count(*) AS positions, count(*) FILTER (lateness < -60) AS early,
  count(*) FILTER (lateness BETWEEN -60 AND 180) AS on_time,
  count(*) FILTER (lateness > 180) AS late, on_time / count(*) AS on_time_share,
  avg(lateness) AS mean_lateness
FROM positions
WHERE route_id IS NOT NULL AND lateness IS NOT NULL
GROUP BY route_id, event_day
