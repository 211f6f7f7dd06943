-- uses: positions
SELECT event_day, transport_mode, operator, count(*) AS positions,
  count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT route_id) AS routes,
  count(DISTINCT run) AS runs
FROM positions
GROUP BY ALL
