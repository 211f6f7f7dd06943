SELECT entity_id, language,
  coalesce(headers[coalesce(header_no, 1)].text, '') AS header_text,
  coalesce(descriptions[coalesce(description_no, 1)].text, '') AS description_text,
  header_no IS NOT NULL AND description_no IS NOT NULL AS translated
FROM (
  SELECT *, list_position([lower(t.language) FOR t IN headers], language) AS header_no,
    list_position([lower(t.language) FOR t IN descriptions], language) AS description_no
  FROM (
    SELECT entity_id, alert.header_text.translation AS headers,
      alert.description_text.translation AS descriptions, unnest(['fi', 'sv', 'en']) AS language
    FROM feed_entities
    WHERE alert IS NOT NULL
    QUALIFY row_number() OVER (
      PARTITION BY entity_id ORDER BY fetched_at DESC, poll_id DESC, entity_no DESC) = 1
  )
)
