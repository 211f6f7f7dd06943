-- uses: current_alerts
-- Each alert's periods and entities in pairs, with open bounds made wide.
SELECT record, coalesce(period.start, 0) AS start, coalesce(period.until, 4102444800) AS until,
  unnest(entities, recursive := true)
FROM (SELECT *, unnest(if(periods = [], [NULL], periods)) AS period FROM current_alerts)
