-- uses: poll_pairs
SELECT cycle_id, previous_cycle, process_code, membership
FROM poll_pairs JOIN cycles USING (cycle_id)
