-- uses: current_alerts
SELECT coalesce(header_text, '') AS header_text, coalesce(description_text, '') AS description_text,
  records, first_seen, msg_time AS last_seen, len(a.periods)::INT AS periods,
  list_sort([p.start FOR p IN a.periods], 'ASC', 'NULLS FIRST')[1] AS active_from,
  list_sort([p.until FOR p IN a.periods], 'DESC', 'NULLS FIRST')[1] AS active_until,
  route_ids, list_sort(list_distinct([e.stop_id FOR e IN entities])) AS stop_ids
FROM current_alerts a
