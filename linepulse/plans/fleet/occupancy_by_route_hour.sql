-- uses: positions
SELECT route_id, direction,
  hour(timezone('Europe/Helsinki', to_timestamp(tsi)))::INT AS local_hour,
  count(*) AS positions, count(DISTINCT run) AS runs, avg(occu) AS mean_occupancy,
  max(occu) AS max_occupancy, avg((occu >= 80)::INT) AS crowded_share
FROM positions
SEMI JOIN (SELECT run FROM positions WHERE occu BETWEEN 1 AND 100) USING (run)
WHERE occu BETWEEN 0 AND 100
GROUP BY ALL
