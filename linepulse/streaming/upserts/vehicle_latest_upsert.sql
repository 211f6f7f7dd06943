-- uses: positions
SELECT operator, vehicle_id, tsi AS timestamp_int, route_id, direction,
  if(located, lat, NULL) AS latitude, if(located, long, NULL) AS longitude, spd AS speed, lateness
FROM positions
QUALIFY tsi = max(tsi) OVER (PARTITION BY operator, vehicle_id)
