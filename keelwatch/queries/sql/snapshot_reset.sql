SELECT stage, count(process_code) AS snapshot_rows, count(DISTINCT process_code) AS snapshot_codes,
       (SELECT count(*) FROM change_log) AS log_rows
FROM (
    SELECT unnest(['before', 'cleared', 'reseeded']) AS stage,
           unnest([min(cycle_id), NULL, max(cycle_id)]) AS cycle_id
    FROM shipment_snapshots
) LEFT JOIN shipment_snapshots USING (cycle_id)
GROUP BY stage
