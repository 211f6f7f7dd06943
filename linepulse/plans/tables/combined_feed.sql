-- uses: flat_weather, flat_vehicles
SELECT longitude, latitude, weather_main, weather_description, temperature, feels_like_temperature,
  pressure, humidity, visibility, wind_speed, wind_direction, cloud_coverage,
  timestamp::TEXT AS timestamp, country, city_name
FROM flat_weather
WHERE feed IN ('weather_frames', 'vehicle_frames') AND topic = 'weather-data'
UNION ALL BY NAME
SELECT * EXCLUDE (feed, topic, msg_partition, msg_offset, msg_second)
FROM flat_vehicles
WHERE feed IN ('weather_frames', 'vehicle_frames') AND topic = 'mqtt-data'
