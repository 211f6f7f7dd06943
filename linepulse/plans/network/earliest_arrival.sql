-- uses: hops
WITH RECURSIVE hubs AS (
  SELECT start_date, from_station
  FROM hops
  GROUP BY start_date, from_station
  QUALIFY row_number() OVER (PARTITION BY start_date ORDER BY count(*) DESC, from_station) = 1
), usable AS (
  SELECT start_date, trip_id, call_no, to_station, arrival_time, from_station AS origin_id
  FROM hops JOIN hubs USING (start_date, from_station)
  UNION
  SELECT h.start_date, h.trip_id, h.call_no, h.to_station, h.arrival_time, u.origin_id
  FROM usable u JOIN hops h ON h.start_date = u.start_date AND h.from_station = u.to_station
  WHERE h.departure_time >= u.arrival_time + 120
    OR (h.trip_id = u.trip_id AND h.call_no = u.call_no + 1)
)
SELECT start_date, to_station AS station_id, origin_id, min(arrival_time) AS arrival_time
FROM usable
WHERE to_station <> origin_id
GROUP BY ALL
