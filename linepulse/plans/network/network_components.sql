-- uses: hops
WITH RECURSIVE neighbours AS (
  SELECT from_station, to_station FROM hops UNION SELECT to_station, from_station FROM hops
), reached AS (
  SELECT from_station AS station_id, from_station AS origin
  FROM neighbours GROUP BY ALL HAVING from_station < min(to_station)
  UNION
  SELECT to_station, origin
  FROM reached JOIN neighbours ON from_station = station_id
  WHERE origin < to_station
), labelled AS (
  SELECT station_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
  FROM reached
  GROUP BY station_id
)
SELECT *, rank() OVER (ORDER BY component_size DESC, component_id) = 1 AS in_main
FROM labelled
