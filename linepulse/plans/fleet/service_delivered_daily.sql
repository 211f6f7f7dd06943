-- uses: run_summaries
SELECT route_id, operating_day, count(*) AS runs,
  count(DISTINCT (operator, vehicle_id)) AS vehicles,
  sum(distance_m) / 1000 AS vehicle_km, sum(last_time - first_time) / 3600 AS vehicle_hours,
  vehicle_km / (any_value(measured) / 3600) AS commercial_speed,
  avg((last_lateness BETWEEN -60 AND 180)::INT) AS on_time_share
FROM run_summaries
LEFT JOIN (
  SELECT route_id, operating_day, sum(tsi - previous.tsi) AS measured
  FROM fix_steps
  WHERE along = 'run' AND run IS NOT NULL AND metres / (tsi - previous.tsi) <= 70
  GROUP BY ALL
) USING (route_id, operating_day)
GROUP BY route_id, operating_day
