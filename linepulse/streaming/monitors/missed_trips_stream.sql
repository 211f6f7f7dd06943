-- uses: positions, planned_trips
SELECT trip_id, start_date, t.route_id, scheduled_start, min(tsi) AS first_seen,
  if(min(tsi) IS NULL, 'missing', 'seen_late') AS status
FROM planned_trips t LEFT JOIN positions ON run[3:] = service
WHERE direction_id IN (0, 1) AND scheduled_start + 300 < (SELECT max(tsi) FROM positions)
GROUP BY ALL
HAVING coalesce(min(tsi) > scheduled_start + 300, true)
