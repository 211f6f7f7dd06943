-- uses: flat_weather
SELECT longitude, latitude, weather_main, weather_description, temperature, feels_like_temperature,
  pressure, humidity, visibility, wind_speed, wind_direction, cloud_coverage, timestamp, country,
  city_name
FROM flat_weather
WHERE feed = 'weather_frames'
