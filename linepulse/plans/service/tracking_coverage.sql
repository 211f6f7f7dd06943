-- uses: runs, calls
SELECT route_id, start_date, count(*) FILTER (announced AND driven) AS matched,
  count(*) FILTER (driven IS NULL) AS announced_only,
  count(*) FILTER (announced IS NULL) AS driven_only,
  matched / nullif(count(announced), 0) AS tracked_share
FROM (
  SELECT DISTINCT route_id, replace(operating_day, '-', '') AS start_date,
    start_time AS start_minute, true AS driven
  FROM runs
)
FULL JOIN (
  SELECT DISTINCT route_id, start_date, start_minute, true AS announced
  FROM calls
  WHERE route_id IS NOT NULL AND start_minute IS NOT NULL
) USING (route_id, start_date, start_minute)
GROUP BY route_id, start_date
