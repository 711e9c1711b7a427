-- uses: field_changes
SELECT * FROM change_log
WHERE process_code NOT IN (SELECT process_code FROM poll_pairs WHERE membership = 'removed')
UNION ALL
SELECT * EXCLUDE (facts) FROM field_changes c
WHERE NOT facts.is_current AND NOT facts.date_moved AND NOT facts.unconfirmed AND NOT EXISTS (
    SELECT 1 FROM poll_pairs p
    WHERE p.membership = 'removed' AND p.process_code = c.process_code AND p.cycle_id > c.cycle_id)
