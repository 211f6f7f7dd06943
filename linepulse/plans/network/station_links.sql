-- uses: hops
SELECT from_station, to_station, count(*) AS hops, count(DISTINCT route_id) AS routes,
  min(ride) AS min_ride, list_sort(list(ride))[(count(*) * 50 + 99) // 100] AS median_ride,
  list_sort(list(ride))[(count(*) * 90 + 99) // 100] AS p90_ride, avg(ride) AS mean_ride
FROM hops
GROUP BY ALL
