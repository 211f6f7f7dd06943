-- uses: runs, fix_steps
SELECT operator, vehicle_id, route_id, direction, operating_day, start_time, positions, first_time,
  last_time, longest_gap, coalesce(distance_m, 0) AS distance_m, max_speed, first_lateness,
  last_lateness, max_lateness
FROM runs
JOIN (
  SELECT run, count(*) AS positions, max(gap) AS longest_gap, max(spd) AS max_speed,
    max(lateness) AS max_lateness
  FROM (SELECT *, tsi - lag(tsi) OVER (PARTITION BY run ORDER BY tsi) AS gap FROM positions)
  GROUP BY run
) USING (run)
LEFT JOIN (
  SELECT run, sum(metres) AS distance_m
  FROM fix_steps
  WHERE along = 'run' AND metres / (tsi - previous.tsi) <= 70
  GROUP BY run
) USING (run)
