-- uses: decoded_alerts
SELECT * REPLACE (
  nullif(header_text, '') AS header_text,
  nullif(description_text, '') AS description_text,
  [
    {
      'start': CASE WHEN p.start BETWEEN 1 AND 4102444799 THEN p.start END,
      'until': CASE WHEN p.until BETWEEN 1 AND 4102444799 THEN p.until END
    } FOR p IN periods
  ] AS periods,
  [
    {
      'agency_id': nullif(e.agency_id, ''),
      'route_id': nullif(e.route_id, ''),
      'stop_id': nullif(e.stop_id, '')
    } FOR e IN entities
  ] AS entities
)
FROM decoded_alerts
WHERE header_text <> '' OR description_text <> ''
