-- uses: observations
SELECT site_id, DATE '1970-01-01' + (dt // 86400)::INT AS event_day, count(*) AS observations,
  min(temperature) AS min_temperature, max(temperature) AS max_temperature,
  avg(temperature) AS mean_temperature, max(wind_speed) AS max_wind_speed,
  count(*) FILTER (weather_main IN ('Rain', 'Snow')) AS wet_observations,
  any_value(weather_main ORDER BY alike DESC, weather_main) AS usual_condition
FROM (
  SELECT *, count(*) OVER (PARTITION BY site_id, dt // 86400, weather_main) AS alike
  FROM observations
)
GROUP BY ALL
