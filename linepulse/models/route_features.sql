-- uses: positions
SELECT route_id, avg(spd) AS mean_speed, avg(lateness) AS mean_lateness,
  avg((lateness > 180)::INT) AS late_share
FROM positions
WHERE route_id IS NOT NULL AND spd IS NOT NULL AND lateness IS NOT NULL
GROUP BY ALL
