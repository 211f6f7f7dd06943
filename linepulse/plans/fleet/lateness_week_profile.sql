-- uses: positions
SELECT transport_mode, isodow(clock)::INT AS weekday, hour(clock)::INT AS local_hour,
  count(*) AS positions, avg(lateness) AS mean_lateness, stddev_samp(lateness) AS stddev_lateness,
  list_sort(list(lateness))[(count(*) * 90 + 99) // 100] AS p90_lateness
FROM (SELECT *, timezone('Europe/Helsinki', to_timestamp(tsi)) AS clock FROM positions)
WHERE lateness IS NOT NULL
GROUP BY ALL
