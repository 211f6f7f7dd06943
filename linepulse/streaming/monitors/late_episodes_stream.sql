-- uses: positions
SELECT operator, vehicle_id, min(tsi) AS opened_at, route_id, closed_at, count(*) AS positions,
  max(lateness) AS peak_lateness
FROM (
  SELECT *,
    max(tsi) FILTER (lateness > 300) OVER (PARTITION BY run ORDER BY tsi) AS last_bad,
    max(tsi) FILTER (lateness <= 180) OVER (PARTITION BY run ORDER BY tsi) AS last_good,
    min(tsi) FILTER (lateness <= 180) OVER (PARTITION BY run ORDER BY tsi DESC) AS closed_at
  FROM positions
  WHERE run IS NOT NULL AND lateness IS NOT NULL
)
WHERE last_bad > coalesce(last_good, 0)
GROUP BY operator, vehicle_id, route_id, run, closed_at
