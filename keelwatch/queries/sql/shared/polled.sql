-- The row that counts for each cycle and code.
SELECT DISTINCT ON (cycle_id, process_code) * FROM shipment_snapshots ORDER BY ALL DESC NULLS LAST
