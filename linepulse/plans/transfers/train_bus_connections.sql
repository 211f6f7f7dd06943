-- uses: call_pairs
SELECT trip_id, start_date, stop_id, to_route AS bus_route, station_id, from_route AS train_route,
  arrival_time, min(gap) FILTER (gap >= 120) AS wait_seconds, bool_or(gap < 120) AS just_missed
FROM call_pairs
WHERE from_mode = 'train' AND gap BETWEEN -300 AND 3600
GROUP BY ALL
