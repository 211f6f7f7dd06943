-- uses: positions
SELECT operator, vehicle_id, tsi AS timestamp_int, stop_id, station_id, distance_m
FROM positions
LEFT JOIN (
  SELECT operator, vehicle_id, tsi, stop_id,
    coalesce(nullif(parent_station, ''), stop_id) AS station_id,
    2 * 6371000 * asin(sqrt(least(1,
      sin(radians(lat - stop_lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(stop_lat))
        * sin(radians(long - stop_lon) / 2) ^ 2))) AS distance_m
  FROM positions
  JOIN transit_stops ON stop_lat BETWEEN lat - 0.002 AND lat + 0.002
  WHERE located AND abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
    AND (stop_lat <> 0 OR stop_lon <> 0) AND distance_m <= 150
  QUALIFY row_number() OVER (
    PARTITION BY operator, vehicle_id, tsi ORDER BY distance_m, stop_id) = 1
) USING (operator, vehicle_id, tsi)
WHERE located
