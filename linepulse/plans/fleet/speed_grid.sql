-- uses: positions
SELECT transport_mode, floor(lat * 200)::INT AS cell_y, floor(long * 100)::INT AS cell_x,
  count(*) AS positions, count(DISTINCT [operator, vehicle_id]) AS vehicles, avg(spd) AS mean_speed,
  avg((spd < 2)::INT) AS slow_share, avg(lateness) AS mean_lateness
FROM positions
WHERE located AND spd >= 0 AND drst IS DISTINCT FROM 1
GROUP BY ALL
