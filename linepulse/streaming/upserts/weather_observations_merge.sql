-- uses: observations
SELECT site_id, dt AS observed_at, city_name, weather_main, temperature, humidity, wind_speed,
  visibility, msg_time AS first_seen
FROM observations
