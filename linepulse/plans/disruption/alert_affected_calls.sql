-- uses: calls, alert_spans
SELECT trip_id, start_date, stop_id, route_id, departure_time, count(DISTINCT alert) AS alerts
FROM (
  SELECT c.*, a.record AS alert, start, until
  FROM calls c JOIN alert_spans a ON a.route_id = c.route_id AND a.stop_id IS NULL
  UNION ALL
  SELECT c.*, a.record, start, until
  FROM calls c JOIN alert_spans a ON a.stop_id = c.stop_id
  WHERE a.route_id IS NULL OR a.route_id = c.route_id
)
WHERE start <= departure_time AND departure_time < until
GROUP BY ALL
