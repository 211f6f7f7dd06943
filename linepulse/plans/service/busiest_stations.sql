-- uses: calls
SELECT start_date,
  (row_number() OVER (PARTITION BY start_date ORDER BY count(*) DESC, station_id))::INT AS place,
  station_id, count(*) AS calls, count(DISTINCT route_id) AS routes,
  count(DISTINCT stop_id) AS stops
FROM calls
GROUP BY start_date, station_id
QUALIFY place <= 10
