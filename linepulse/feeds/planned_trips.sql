SELECT trip_key, trip_id, start_date, nullif(route_id, '') AS route_id, direction_id, day_start,
  day_start + clock[1] * 3600 + clock[2] * 60 + clock[3] AS scheduled_start,
  [route_id, CASE direction_id WHEN 0 THEN '1' WHEN 1 THEN '2' END, strftime(midnight, '%Y-%m-%d'),
    printf('%02d:%02d', clock[1] % 24, clock[2])] AS service
FROM (
  SELECT *, try_strptime(start_date, '%Y%m%d') AS midnight,
    epoch(timezone('Europe/Helsinki', midnight + INTERVAL 12 HOUR))::BIGINT - 43200 AS day_start,
    CASE WHEN regexp_full_match(start_time, '\d\d?:[0-5]\d:[0-5]\d')
      THEN try_cast(split(start_time, ':') AS BIGINT[]) END AS clock
  FROM timetable_trips
)
WHERE trip_id <> '' AND regexp_full_match(start_date, '\d{8}') AND year(midnight) BETWEEN 2000 AND 2098
