-- uses: calls
SELECT *, planned_arrival AS announced_arrival, arrival_time - planned_arrival AS actual_shift
FROM calls
WHERE predictions >= 2 AND planned_arrival > announced_at
