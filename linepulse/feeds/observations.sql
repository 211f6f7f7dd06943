-- uses: flat_weather
SELECT site_id, timestamp AS dt, msg_time, humidity, visibility,
  nullif(city_name, '') AS city_name, nullif(weather_main, '') AS weather_main,
  CASE WHEN isfinite(COLUMNS('^(latitude|longitude|temperature|wind_speed)$'))
    THEN COLUMNS('^(latitude|longitude|temperature|wind_speed)$') END
FROM flat_weather
WHERE feed = 'weather_frames' AND site_id IS NOT NULL AND timestamp BETWEEN 1 AND 4102444799
QUALIFY row_number() OVER (PARTITION BY site_id, timestamp ORDER BY record) = 1
