-- uses: positions
-- Each located position with the metres from the one before, along its vehicle and along its run.
SELECT *, 2 * 6371000 * asin(sqrt(least(1,
    sin(radians(lat - previous.lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(previous.lat))
      * sin(radians(long - previous.long) / 2) ^ 2))) AS metres
FROM (
  SELECT *, lag({'tsi': tsi, 'lat': lat, 'long': long}) OVER (
    PARTITION BY operator, vehicle_id, along, if(along = 'run', run, NULL) ORDER BY tsi) AS previous
  FROM (SELECT *, unnest(['vehicle', 'run']) AS along FROM positions WHERE located)
)
WHERE previous IS NOT NULL
