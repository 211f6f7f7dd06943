-- uses: positions
WITH RECURSIVE placed AS (
  SELECT *, floor(lat * 1000)::INT AS y, floor(long * 500)::INT AS x, acc <= -2.5 AS harsh
  FROM positions
  WHERE located AND acc IS NOT NULL
), hot AS (
  SELECT y, x FROM placed GROUP BY ALL HAVING 20 * count(*) FILTER (harsh) >= count(*)
), connected AS (
  SELECT y, x, [y, x] AS other FROM hot
  UNION
  SELECT h.y, h.x, c.other
  FROM connected c JOIN hot h ON abs(h.y - c.y) <= 1 AND abs(h.x - c.x) <= 1
)
SELECT lowest[1] AS cell_y, lowest[2] AS cell_x, count(DISTINCT [y, x]) AS cells,
  count(*) AS positions, count(*) FILTER (harsh) AS harsh_positions,
  count(DISTINCT [operator, vehicle_id]) FILTER (harsh) AS vehicles,
  avg(lat) FILTER (harsh) AS latitude, avg(long) FILTER (harsh) AS longitude
FROM placed
JOIN (SELECT y, x, min(other) AS lowest FROM connected GROUP BY ALL) USING (y, x)
GROUP BY lowest
