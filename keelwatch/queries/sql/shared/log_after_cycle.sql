-- uses: field_changes
SELECT * FROM change_log
WHERE process_code NOT IN (SELECT process_code FROM current_pairs WHERE membership = 'removed')
UNION ALL
SELECT * EXCLUDE (facts) FROM field_changes
WHERE facts.is_current AND NOT facts.date_moved AND NOT facts.unconfirmed
