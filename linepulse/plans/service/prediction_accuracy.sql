-- uses: calls
SELECT transport_mode,
  list_max([bound FOR bound IN [0, 120, 300, 600, 1200] IF bound <= horizon]) AS horizon_from,
  count(*) AS predictions, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
  avg((abs(miss) <= 60)::INT) AS within_minute_share
FROM (
  SELECT c.transport_mode, p.arrival_time - p.msg_second AS horizon,
    p.arrival_time - c.arrival_time AS miss
  FROM predictions p JOIN calls c USING (trip_id, start_date, stop_id)
  WHERE p.record < c.record AND horizon >= 0
)
GROUP BY ALL
