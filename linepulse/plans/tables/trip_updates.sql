-- uses: decoded_trips
SELECT coalesce(COLUMNS(*), 'N/A')
FROM (
  SELECT trip_id AS "Trip ID", route_id AS "Route ID", start_time AS "Start Time",
    start_date AS "Start Date", stop_id AS "Stop ID",
    if(arrival_time >= 253402300800, '+', '')
      || make_timestamp(arrival_time * 1000000)::TEXT AS "Arrival Time",
    if(departure_time >= 253402300800, '+', '')
      || make_timestamp(departure_time * 1000000)::TEXT AS "Departure Time"
  FROM (SELECT *, unnest(updates, recursive := true) FROM decoded_trips)
)
