-- uses: hops
SELECT from_station, to_station, count(*) AS hops, count(*) FILTER (lost > 0) AS slower_hops,
  avg(lost) AS mean_lost, list_sort(list(lost))[(count(*) * 50 + 99) // 100] AS median_lost,
  list_sort(list(lost))[(count(*) * 90 + 99) // 100] AS p90_lost
FROM (
  SELECT from_station, to_station, ride - (b.arrival_time - a.departure_time) AS lost
  FROM hops h
  JOIN calls c
    ON c.trip_id = h.trip_id AND c.start_date = h.start_date AND c.call_no = h.call_no + 1
  JOIN predictions a
    ON a.trip_id = h.trip_id AND a.start_date = h.start_date AND a.stop_id = h.stop_id
  JOIN predictions b ON b.record = a.record AND b.stop_id = c.stop_id
  QUALIFY row_number() OVER (PARTITION BY h.trip_id, h.start_date, h.call_no ORDER BY a.record) = 1
)
GROUP BY ALL
