-- uses: planned_trips
SELECT trip_key, stop_sequence, trip_id, start_date, route_id, nullif(stop_id, '') AS stop_id,
  day_start + arrival[1] * 3600 + arrival[2] * 60 + arrival[3] AS scheduled_arrival,
  day_start + departure[1] * 3600 + departure[2] * 60 + departure[3] AS scheduled_departure
FROM (
  SELECT *, coalesce(arrival_time, departure_time) AS arrival,
    coalesce(departure_time, arrival_time) AS departure
  FROM (
    SELECT trip_key, stop_sequence, stop_id,
      CASE WHEN stop_id <> '' AND regexp_full_match(COLUMNS('_time$'), '\d\d?:[0-5]\d:[0-5]\d')
        THEN try_cast(split(COLUMNS('_time$'), ':') AS BIGINT[]) END
    FROM timetable_stop_times
  )
)
LEFT JOIN planned_trips USING (trip_key)
