-- uses: runs
SELECT route_id, count(*) AS turnarounds, avg(layover) AS mean_layover,
  avg(inbound) AS mean_inbound, avg(first_lateness) AS mean_outbound,
  count(*) FILTER (inbound > 180) AS late_inbound,
  count(*) FILTER (inbound > 180 AND first_lateness > 180) AS carried_over
FROM (
  SELECT *, first_time - lag(last_time) OVER duty AS layover,
    lag(last_lateness) OVER duty AS inbound
  FROM runs
  WINDOW duty AS (PARTITION BY operator, vehicle_id ORDER BY first_time)
)
WHERE layover BETWEEN 1 AND 1800 AND inbound IS NOT NULL AND first_lateness IS NOT NULL
GROUP BY ALL
