-- uses: positions
SELECT operator, event_day, count(*) AS positions,
  list_sort(list(lag))[(count(*) * 50 + 99) // 100] AS median_lag,
  list_sort(list(lag))[(count(*) * 95 + 99) // 100] AS p95_lag,
  max(lag) AS max_lag, count(*) FILTER (lag > 60) AS over_minute,
  count(*) FILTER (newest_so_far > tsi) AS out_of_order
FROM (
  SELECT *, msg_second - tsi AS lag,
    max(tsi) OVER (PARTITION BY operator, vehicle_id ORDER BY record) AS newest_so_far
  FROM positions
)
GROUP BY ALL
