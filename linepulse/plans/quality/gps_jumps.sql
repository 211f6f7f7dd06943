-- uses: fix_steps
SELECT operator, vehicle_id, tsi AS timestamp_int, previous.tsi AS previous_time,
  metres AS distance_m, metres / (tsi - previous.tsi) AS implied_speed
FROM fix_steps
WHERE along = 'vehicle' AND tsi - previous.tsi <= 120 AND implied_speed > 70
