-- uses: positions
SELECT operator, vehicle_id, route_id, direction, operating_day, start_time, run, transport_mode,
  min(tsi) AS first_time, max(tsi) AS last_time,
  arg_min(lateness, tsi) AS first_lateness, arg_max(lateness, tsi) AS last_lateness
FROM positions
WHERE run IS NOT NULL
GROUP BY ALL
