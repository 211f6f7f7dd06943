-- uses: flat_vehicles
SELECT * EXCLUDE (feed, topic, msg_second)
FROM flat_vehicles
WHERE feed = 'vehicle_frames' AND msg_second >= epoch(TIMESTAMP '2024-03-25')
