-- uses: polled, current_rows
-- Each code of the last poll or of the current view, with its stored and its current row.
WITH last_cycle AS (SELECT max(cycle_id) AS id FROM shipment_snapshots),
earlier AS (SELECT * FROM polled WHERE cycle_id = (SELECT id FROM last_cycle)),
later AS (
    SELECT (SELECT id + 1 FROM last_cycle) AS cycle_id,
           TIMESTAMP '2026-03-31 11:20:00' AS polled_at, *
    FROM current_rows
)
SELECT (SELECT id + 1 FROM last_cycle) AS cycle_id, process_code, earlier AS a, later AS b,
       CASE WHEN earlier.polled_at IS NULL THEN 'added' WHEN later.polled_at IS NULL THEN 'removed'
            ELSE 'common' END AS membership
FROM earlier FULL JOIN later USING (process_code)
