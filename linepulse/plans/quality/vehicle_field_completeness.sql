-- uses: positions
SELECT operator, field_name, count(*) AS positions, count(*) FILTER (absent) AS missing,
  avg(absent::INT) AS missing_share
FROM (
  SELECT operator,
    unnest(['spd', 'hdg', 'lat', 'long', 'acc', 'dl', 'odo', 'drst', 'route', 'occu'])
      AS field_name,
    unnest([spd, hdg, lat, long, acc, dl, odo, drst, length(route_id), occu]) IS NULL AS absent
  FROM positions
)
GROUP BY ALL
