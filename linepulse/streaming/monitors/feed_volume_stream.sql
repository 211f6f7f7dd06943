-- uses: all_records
SELECT topic, to_timestamp(floor(msg_second / 300) * 300) AS window_start, count(*) AS records,
  count(*) FILTER (bytes = 0) AS empty_records, sum(bytes)::BIGINT AS value_bytes,
  max(bytes)::INT AS max_value_bytes
FROM (SELECT *, coalesce(octet_length(msg_value), 0) AS bytes FROM all_records)
GROUP BY ALL
