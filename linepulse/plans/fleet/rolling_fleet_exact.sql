-- uses: positions
SELECT d.operator, d.event_day, count(*) AS positions_7d,
  count(DISTINCT vehicle_id) AS vehicles_7d, count(DISTINCT run) AS runs_7d
FROM (SELECT DISTINCT operator, event_day FROM positions) d
JOIN positions p ON p.operator = d.operator AND p.event_day BETWEEN d.event_day - 6 AND d.event_day
GROUP BY ALL
