-- uses: positions
SELECT route_id, to_timestamp((tsi // 300 - back) * 300) AS window_start, count(*) AS positions,
  avg(lateness) AS mean_lateness, max(lateness) AS max_lateness,
  avg((lateness > 180)::INT) AS late_share
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM positions)
WHERE route_id IS NOT NULL AND lateness IS NOT NULL
GROUP BY ALL
