-- uses: positions, alert_spans
SELECT route_id, count(*) FILTER (alerted) AS alerted_positions,
  count(*) FILTER (NOT alerted) AS other_positions,
  avg(lateness) FILTER (alerted) AS alerted_mean_lateness,
  avg(lateness) FILTER (NOT alerted) AS other_mean_lateness,
  count(*) FILTER (NOT alerted AND lateness > 300) AS unannounced_late
FROM (
  SELECT *, EXISTS (
    FROM alert_spans a WHERE a.route_id = p.route_id AND a.start <= p.tsi AND p.tsi < a.until
  ) AS alerted
  FROM positions p
  WHERE route_id IS NOT NULL AND lateness IS NOT NULL
)
GROUP BY ALL
