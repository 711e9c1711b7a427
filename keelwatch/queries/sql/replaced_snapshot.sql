-- uses: open_shipments
SELECT * EXCLUDE (destination_port) FROM open_shipments
UNION ALL
SELECT * EXCLUDE (cycle_id, polled_at) FROM shipment_snapshots
WHERE cycle_id = (SELECT max(cycle_id) FROM shipment_snapshots) AND NOT EXISTS (FROM open_shipments)
