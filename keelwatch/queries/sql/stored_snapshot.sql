SELECT * EXCLUDE (cycle_id, polled_at) FROM shipment_snapshots
WHERE cycle_id = (SELECT max(cycle_id) FROM shipment_snapshots)
