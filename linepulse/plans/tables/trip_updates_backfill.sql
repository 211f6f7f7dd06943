-- uses: decoded_trips
SELECT msg_partition, msg_offset, if(updates = [], 0, place)::INT AS element_no,
  make_timestamp(epoch_us(msg_time))::DATE AS record_day, trip_id, route_id, start_date, start_time,
  item.stop_id AS stop_id,
  timezone('Europe/Helsinki', to_timestamp(
    CASE WHEN item.arrival_time BETWEEN 1 AND 4102444799 THEN item.arrival_time END
  ))::TEXT AS arrival_local,
  timezone('Europe/Helsinki', to_timestamp(
    CASE WHEN item.departure_time BETWEEN 1 AND 4102444799 THEN item.departure_time END
  ))::TEXT AS departure_local
FROM (
  SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
  FROM (SELECT *, if(updates = [], [NULL], updates) AS items FROM decoded_trips)
)
