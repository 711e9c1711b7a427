-- uses: polled
SELECT * EXCLUDE (cycle_id, polled_at) FROM polled
WHERE cycle_id = (SELECT max(cycle_id) FROM polled)
