-- uses: positions, observations
SELECT *
FROM positions
LEFT JOIN (
  SELECT operator, vehicle_id, tsi, site_id, dt, weather_main, temperature, wind_speed
  FROM positions JOIN observations ON dt BETWEEN tsi - 3600 AND tsi
  WHERE located AND abs(latitude) <= 90 AND abs(longitude) <= 180
    AND (latitude <> 0 OR longitude <> 0)
  QUALIFY row_number() OVER (
    PARTITION BY operator, vehicle_id, tsi
    ORDER BY sin(radians(lat - latitude) / 2) ^ 2
      + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(long - longitude) / 2) ^ 2,
      dt DESC, site_id) = 1
) USING (operator, vehicle_id, tsi)
