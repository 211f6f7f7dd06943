-- uses: all_records
SELECT topic, make_timestamp(epoch_us(msg_time))::DATE AS record_day, count(*) AS records,
  count(*) - count(msg_value) AS null_values,
  coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
  min(msg_time) AS first_time, max(msg_time) AS last_time
FROM all_records
GROUP BY ALL
