-- uses: poll_pairs
WITH written AS (
    SELECT * EXCLUDE (polled_at) FROM polled
    EXCEPT
    SELECT next_cycle, p.* EXCLUDE (cycle_id, polled_at) FROM polled p JOIN cycles USING (cycle_id)
)
SELECT cycle_id, process_code, if(membership = 'common', 'update', 'insert') AS action,
       written.* EXCLUDE (cycle_id, process_code)
FROM written LEFT JOIN poll_pairs USING (cycle_id, process_code)
UNION ALL BY NAME
SELECT cycle_id, process_code, 'delete' AS action FROM poll_pairs WHERE membership = 'removed'
