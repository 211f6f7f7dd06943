-- uses: flat_vehicles
SELECT * EXCLUDE (feed, topic, msg_partition, msg_offset, msg_second)
FROM flat_vehicles
WHERE feed = 'vehicle_frames'
