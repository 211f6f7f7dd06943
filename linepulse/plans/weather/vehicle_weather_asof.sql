-- uses: positions_in_weather
SELECT operator, vehicle_id, tsi AS timestamp_int, route_id, lateness, site_id,
  tsi - dt AS weather_age, weather_main, temperature, wind_speed
FROM positions_in_weather
