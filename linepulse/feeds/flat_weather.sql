-- uses: all_records
-- Every record read as a weather document.
SELECT feed, topic, msg_partition, msg_offset, msg_time, record,
  COLUMNS('^(weather_main|weather_description|country|city_name)$') ->> '$',
  try_cast(regexp_extract(
    COLUMNS('^(site_id|pressure|humidity|visibility|wind_direction|cloud_coverage)$'),
    '^-?\d+$') AS INT),
  try_cast(regexp_extract(dt, '^-?\d+$') AS BIGINT) AS timestamp,
  try_cast(regexp_replace(
    COLUMNS('^(longitude|latitude|temperature|feels_like_temperature|wind_speed)$'),
    '^"(NaN|-?Infinity)"$', '\1') AS DOUBLE)
FROM (
  SELECT *, list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.weather[*]')) AS listed,
    doc -> '$.coord.lon' AS longitude, doc -> '$.coord.lat' AS latitude,
    CASE WHEN listed THEN doc -> '$.weather[0].main' END AS weather_main,
    CASE WHEN listed THEN doc -> '$.weather[0].description' END AS weather_description,
    doc -> '$.main.temp' AS temperature, doc -> '$.main.feels_like' AS feels_like_temperature,
    doc -> '$.main.pressure' AS pressure, doc -> '$.main.humidity' AS humidity,
    doc -> '$.visibility' AS visibility, doc -> '$.wind.speed' AS wind_speed,
    doc -> '$.wind.deg' AS wind_direction, doc -> '$.clouds.all' AS cloud_coverage,
    doc -> '$.dt' AS dt, doc -> '$.sys.country' AS country, doc -> '$.name' AS city_name,
    doc -> '$.id' AS site_id
  FROM all_records
)
