-- uses: positions
SELECT route_id, list(lateness ORDER BY lateness) AS latenesses
FROM positions
WHERE route_id IS NOT NULL AND lateness IS NOT NULL
GROUP BY ALL
