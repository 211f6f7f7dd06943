-- uses: positions
-- Each position of a run that has a lateness, with the one that it is asked to forecast, if any.
WITH timed AS (FROM positions WHERE run IS NOT NULL AND lateness IS NOT NULL)
SELECT now.*, later.tsi AS target_time, later.lateness AS actual_lateness
FROM timed now
LEFT JOIN timed later ON later.run = now.run AND later.tsi BETWEEN now.tsi + 300 AND now.tsi + 420
QUALIFY row_number() OVER (PARTITION BY now.run, now.tsi ORDER BY later.tsi) = 1
