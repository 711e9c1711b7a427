-- uses: cycles, polled
-- Each code of a cycle or of the cycle before it, with its earlier and its later row.
WITH earlier AS (
    SELECT next_cycle AS cycle_id, process_code, p AS earlier_row
    FROM polled p JOIN cycles USING (cycle_id) WHERE next_cycle IS NOT NULL
), later AS (
    SELECT cycle_id, process_code, p AS later_row
    FROM polled p JOIN cycles USING (cycle_id) WHERE previous_cycle IS NOT NULL
)
SELECT cycle_id, process_code, earlier_row AS a, later_row AS b,
       CASE WHEN earlier.cycle_id IS NULL THEN 'added' WHEN later.cycle_id IS NULL THEN 'removed'
            ELSE 'common' END AS membership
FROM earlier FULL JOIN later USING (cycle_id, process_code)
