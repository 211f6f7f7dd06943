-- uses: positions
SELECT route_id, direction, count(*) AS openings, avg(dwell) AS mean_dwell,
  list_sort(list(dwell))[(count(*) * 50 + 99) // 100] AS median_dwell,
  list_sort(list(dwell))[(count(*) * 90 + 99) // 100] AS p90_dwell, max(dwell) AS max_dwell
FROM (
  SELECT *, lag(drst, 1, 0) OVER (PARTITION BY run ORDER BY tsi) AS before,
    min(tsi) FILTER (drst = 0) OVER (PARTITION BY run ORDER BY tsi DESC) - tsi AS dwell
  FROM positions
  WHERE run IS NOT NULL AND drst IN (0, 1)
)
WHERE drst = 1 AND before = 0 AND dwell IS NOT NULL
GROUP BY ALL
