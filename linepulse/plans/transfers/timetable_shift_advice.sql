-- uses: call_pairs
SELECT station_id, bus_route, first(shift ORDER BY met DESC, abs(shift), shift)::INT AS best_shift,
  coalesce(max(met) FILTER (shift = 0), 0) AS met_now, max(met) AS met_best
FROM (
  SELECT station_id, to_route AS bus_route, shift,
    count(DISTINCT [trip_id, start_date, stop_id]) AS met
  FROM (
    SELECT *, unnest(generate_series(-10, 10)) AS shift
    FROM call_pairs
    WHERE from_mode = 'train' AND abs(gap) <= 3600
  )
  WHERE gap + 60 * shift BETWEEN 120 AND 600
  GROUP BY ALL
)
GROUP BY ALL
