-- uses: predictions
SELECT trip_id, start_date, stop_id, version_no, arrival_time, departure_time,
  min(msg_time) AS valid_from,
  lead(min(msg_time)) OVER (PARTITION BY trip_id, start_date, stop_id ORDER BY version_no)
    AS valid_to,
  count(*) AS records
FROM (
  SELECT *,
    (count_if(opens) OVER (PARTITION BY trip_id, start_date, stop_id ORDER BY record))::INT
      AS version_no
  FROM (
    SELECT *, [arrival_time, departure_time] IS DISTINCT FROM lag([arrival_time, departure_time])
      OVER (PARTITION BY trip_id, start_date, stop_id ORDER BY record) AS opens
    FROM predictions
  )
)
GROUP BY trip_id, start_date, stop_id, version_no, arrival_time, departure_time
