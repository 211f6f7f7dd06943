SELECT route_id, start_date, count(*) AS trips,
  count(*) FILTER (status = 'CANCELED') AS cancelled, count(*) FILTER (status = 'ADDED') AS added,
  cancelled / trips AS cancelled_share, sum(skipped)::BIGINT AS skipped_stops
FROM (
  SELECT trip.trip_id, trip.start_date AS start_date,
    last(trip.route_id ORDER BY fetched_at, poll_id, entity_no) AS route_id,
    last(trip.schedule_relationship ORDER BY fetched_at, poll_id, entity_no) AS status,
    list_unique(flatten(list([
      u.stop_id FOR u IN stop_time_update IF u.schedule_relationship = 'SKIPPED' AND u.stop_id <> ''
    ]))) AS skipped
  FROM (SELECT *, unnest(trip_update) FROM feed_entities WHERE is_deleted IS NOT TRUE)
  WHERE trip.trip_id <> '' AND trip.start_date <> ''
  GROUP BY 1, 2
)
WHERE route_id <> ''
GROUP BY route_id, start_date
