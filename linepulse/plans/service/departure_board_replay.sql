-- uses: predictions
SELECT stop_id, board_time,
  (row_number() OVER (
    PARTITION BY stop_id, board_time ORDER BY departure_time, trip_id, start_date))::INT AS slot,
  trip_id, start_date, route_id, departure_time
FROM (SELECT *, (departure_time // 900 - unnest([0, 1, 2])) * 900 AS board_time FROM predictions) p
WHERE departure_time <= board_time + 1800 AND msg_second <= board_time AND NOT EXISTS (
  FROM predictions later
  WHERE later.trip_id = p.trip_id AND later.start_date = p.start_date AND later.stop_id = p.stop_id
    AND later.record > p.record AND later.msg_second <= p.board_time
)
QUALIFY slot <= 3
