-- uses: positions
SELECT transport_mode, to_timestamp(tsi // 900 * 900) AS window_start, count(*) AS positions,
  count(DISTINCT [operator, vehicle_id]) AS vehicles
FROM positions
GROUP BY ALL
