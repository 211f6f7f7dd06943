-- uses: station_links
SELECT trip_id, start_date, stop_id, route_id, departure_time, from_station, to_station, ride,
  median_ride,
  list_sort(list(abs(ride - median_ride)) OVER (PARTITION BY from_station, to_station))[
    (l.hops + 1) // 2] AS ride_spread
FROM hops JOIN station_links l USING (from_station, to_station)
WHERE l.hops >= 3
QUALIFY ride - median_ride > greatest(120, 5 * ride_spread)
