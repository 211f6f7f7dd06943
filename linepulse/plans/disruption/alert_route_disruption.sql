-- uses: alert_spans
WITH closed AS (
  SELECT DISTINCT route_id, record, start, until
  FROM alert_spans
  WHERE route_id IS NOT NULL AND start > 0 AND until < 4102444800 AND start < until
), spells AS (
  SELECT route_id, min(start) AS start, max(until) AS until
  FROM (
    SELECT *, count_if(opens) OVER (PARTITION BY route_id ORDER BY start) AS spell
    FROM (
      SELECT *, NOT EXISTS (
        FROM closed b WHERE b.route_id = a.route_id AND b.start < a.start AND b.until >= a.start
      ) AS opens
      FROM closed a
    )
  )
  GROUP BY route_id, spell
)
SELECT route_id, alerts, count(*) AS spells, sum(until - start)::BIGINT AS disrupted_seconds,
  max(until - start) AS longest_spell, min(start) AS first_start, max(until) AS last_end
FROM spells
JOIN (SELECT route_id, count(DISTINCT record) AS alerts FROM closed GROUP BY ALL) USING (route_id)
GROUP BY ALL
