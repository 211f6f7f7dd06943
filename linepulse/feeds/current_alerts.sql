-- uses: alert_versions
SELECT *, count(*) OVER alert AS records, min(msg_time) OVER alert AS first_seen,
  list_sort(list_distinct([e.route_id FOR e IN entities])) AS route_ids
FROM alert_versions
WINDOW alert AS (PARTITION BY header_text, description_text)
QUALIFY row_number() OVER (alert ORDER BY record DESC) = 1
