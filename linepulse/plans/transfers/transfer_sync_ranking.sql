-- uses: call_pairs
SELECT *, chances >= 3 AND 2 * poor > chances AS badly_planned,
  (rank() OVER (ORDER BY poor DESC))::INT AS place
FROM (
  SELECT station_id, from_route, to_route, count(*) AS chances,
    count(*) FILTER (wait IS NULL OR wait > 600) AS poor, poor / chances AS poor_share,
    list_sort(list(wait), 'ASC', 'NULLS LAST')[(count(wait) + 1) // 2] AS median_wait
  FROM (
    SELECT trip_id, start_date, stop_id, station_id, from_route, to_route,
      min(gap) FILTER (gap >= 120) AS wait
    FROM call_pairs
    WHERE gap BETWEEN -300 AND 3600
    GROUP BY ALL
  )
  GROUP BY station_id, from_route, to_route
)
