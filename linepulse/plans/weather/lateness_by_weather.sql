-- uses: positions_in_weather
SELECT transport_mode, coalesce(weather_main, 'unknown') AS weather_main, count(*) AS positions,
  avg(lateness) AS mean_lateness, avg((lateness > 180)::INT) AS late_share, avg(spd) AS mean_speed
FROM positions_in_weather
WHERE lateness IS NOT NULL
GROUP BY 1, 2
