-- uses: runs
SELECT operator, operating_day, count(*) AS runs, max(under_way) AS peak_runs,
  first(first_time ORDER BY under_way DESC, first_time) AS peak_time,
  sum(last_time - first_time)::BIGINT AS service_seconds
FROM (
  SELECT *, (
    SELECT count(*) FROM runs b
    WHERE b.operator = a.operator AND b.operating_day = a.operating_day
      AND a.first_time BETWEEN b.first_time AND b.last_time
  ) AS under_way
  FROM runs a
)
GROUP BY ALL
