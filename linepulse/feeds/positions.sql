-- uses: decoded_vehicles
SELECT *,
  coalesce(abs(lat) <= 90 AND abs(long) <= 180 AND (lat <> 0 OR long <> 0), false) AS located,
  CASE WHEN route_id || direction || operating_day || start_time IS NOT NULL
    THEN [operator::TEXT, vehicle_id::TEXT, route_id, direction, operating_day, start_time]
  END AS run,
  DATE '1970-01-01' + (tsi // 86400)::INT AS event_day,
  coalesce(
    (SELECT nullif(transport_mode, '') FROM transit_routes r WHERE r.route_id = p.route_id),
    'unknown') AS transport_mode
FROM (
  SELECT oper AS operator, veh AS vehicle_id, tsi, record, msg_second, hdg, dl, drst, occu,
    nullif(route, '') AS route_id, nullif(dir, '') AS direction,
    nullif(oday, '') AS operating_day, nullif(start, '') AS start_time, -(dl::BIGINT) AS lateness,
    CASE WHEN isfinite(COLUMNS('^(spd|lat|long|acc|odo)$'))
      THEN COLUMNS('^(spd|lat|long|acc|odo)$') END,
    count(*) OVER (PARTITION BY oper, veh, tsi) AS copies
  FROM decoded_vehicles
  WHERE feed = 'vehicle_frames' AND oper IS NOT NULL AND veh IS NOT NULL
    AND tsi BETWEEN 1 AND 4102444799
  QUALIFY row_number() OVER (PARTITION BY oper, veh, tsi ORDER BY record) = 1
) p
