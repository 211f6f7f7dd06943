-- uses: positions
SELECT operator, vehicle_id, route_id, direction, operating_day, start_time,
  arg_max(lateness, tsi) > 180 AS finished_late, min(tsi) AS first_time, max(tsi) AS last_time
FROM positions
WHERE run IS NOT NULL AND lateness IS NOT NULL
GROUP BY ALL
HAVING max(tsi) - min(tsi) >= 600
