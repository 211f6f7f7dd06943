-- uses: decoded_trips
SELECT trip_id, start_date, item.stop_id AS stop_id, nullif(route_id, '') AS route_id,
  CASE WHEN regexp_full_match(start_time, '\d\d:\d\d:\d\d')
    THEN printf('%02d', try_cast(start_time[1:2] AS INT) % 24) || start_time[3:5]
  END AS start_minute,
  coalesce(arrival, departure) AS arrival_time, coalesce(departure, arrival) AS departure_time,
  record, msg_time, msg_second
FROM (
  SELECT *,
    CASE WHEN item.arrival_time BETWEEN 1 AND 4102444799 THEN item.arrival_time END AS arrival,
    CASE WHEN item.departure_time BETWEEN 1 AND 4102444799 THEN item.departure_time END AS departure
  FROM (
    SELECT *, unnest(updates) AS item, generate_subscripts(updates, 1) AS place FROM decoded_trips
  )
)
WHERE trip_id <> '' AND start_date <> '' AND item.stop_id <> ''
  AND coalesce(arrival, departure) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record, item.stop_id ORDER BY place DESC) = 1
