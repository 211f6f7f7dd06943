-- uses: positions
SELECT operator, vehicle_id, min(tsi) AS first_time, route_id, max(tsi) AS last_time,
  count(*) AS positions, coalesce(first(acc_before ORDER BY tsi) <= -2.5, false) AS hard_stop
FROM (
  SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY run ORDER BY tsi) AS standstill
  FROM (
    SELECT *, lag(acc) OVER trail AS acc_before,
      lag(spd < 0.5 AND drst = 0) OVER trail AND tsi - lag(tsi) OVER trail <= 120 AS goes_on
    FROM positions
    WHERE run IS NOT NULL
    WINDOW trail AS (PARTITION BY run ORDER BY tsi)
  )
  WHERE spd < 0.5 AND drst = 0
)
GROUP BY operator, vehicle_id, route_id, run, standstill
HAVING max(tsi) - min(tsi) >= 180
