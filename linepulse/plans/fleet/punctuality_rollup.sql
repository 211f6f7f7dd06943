-- uses: runs
SELECT
  CASE grouping(mode, oper, route)
    WHEN 7 THEN 'network' WHEN 3 THEN 'mode' WHEN 1 THEN 'operator' ELSE 'route'
  END AS level_name,
  coalesce(mode, 'ALL') AS transport_mode, coalesce(oper::TEXT, 'ALL') AS operator,
  coalesce(route, 'ALL') AS route_id, count(*) AS runs,
  count(*) FILTER (lateness BETWEEN -60 AND 180) AS on_time, on_time / count(*) AS on_time_share,
  avg(lateness) AS mean_lateness,
  list_sort(list(lateness))[(count(*) * 90 + 99) // 100] AS p90_lateness
FROM (
  SELECT transport_mode AS mode, operator AS oper, route_id AS route, last_lateness AS lateness
  FROM runs
  WHERE last_lateness IS NOT NULL
)
GROUP BY ROLLUP (mode, oper, route)
HAVING count(*) > 0
