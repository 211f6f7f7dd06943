-- uses: positions
SELECT operator, vehicle_id, min(tsi) AS first_time, max(tsi) AS last_time, count(*) AS positions,
  count(DISTINCT route_id) AS routes
FROM (
  SELECT *,
    count(*) FILTER (gap >= 600) OVER (PARTITION BY operator, vehicle_id ORDER BY tsi) AS session
  FROM (
    SELECT *, tsi - lag(tsi) OVER (PARTITION BY operator, vehicle_id ORDER BY tsi) AS gap
    FROM positions
  )
)
GROUP BY operator, vehicle_id, session
