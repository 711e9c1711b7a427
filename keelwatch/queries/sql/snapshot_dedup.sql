-- uses: polled
SELECT * FROM polled
JOIN (SELECT cycle_id, process_code, count(*) AS source_rows FROM shipment_snapshots GROUP BY ALL)
USING (cycle_id, process_code)
