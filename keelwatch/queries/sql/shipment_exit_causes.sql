-- uses: watched, graded
SELECT process_code, last_cycle,
       CASE WHEN count(movement_id) = 0 THEN 'deleted'
            WHEN bool_or(confirmed_at IS NOT NULL) THEN 'departed'
            WHEN bool_or(closed_at IS NOT NULL) THEN 'closed'
            WHEN bool_or(etd IS NULL) THEN 'no_etd' ELSE 'other' END AS cause,
       coalesce(max(change_count), 0) AS log_rows
FROM (SELECT process_code, max(cycle_id) AS last_cycle FROM shipment_snapshots GROUP BY ALL)
LEFT JOIN movements USING (process_code) LEFT JOIN graded USING (process_code)
WHERE process_code NOT IN (SELECT process_code FROM watched)
GROUP BY process_code, last_cycle
