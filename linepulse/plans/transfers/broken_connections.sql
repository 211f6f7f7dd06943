-- uses: call_pairs
SELECT trip_id, start_date, stop_id, to_route AS bus_route, station_id,
  onward_call[1] AS bus_trip_id, planned_gap, gap AS final_gap, gap < 120 AS broken
FROM call_pairs
WHERE from_mode = 'train' AND planned_gap BETWEEN 120 AND 600
QUALIFY row_number() OVER (
  PARTITION BY trip_id, start_date, stop_id, to_route ORDER BY planned_gap, onward_call) = 1
