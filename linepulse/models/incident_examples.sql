-- uses: runs, alert_spans
SELECT *, EXISTS (
  FROM alert_spans a
  WHERE a.route_id = r.route_id AND a.start > r.first_time AND a.start <= r.last_time
) AS had_incident
FROM runs r
