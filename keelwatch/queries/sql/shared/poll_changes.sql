-- uses: field_changes
SELECT cycle_id, process_code, 'changed' AS change_type, field, old_value, new_value
FROM field_changes WHERE NOT facts.is_current
UNION ALL
SELECT cycle_id, process_code, membership, NULL, NULL, NULL
FROM poll_pairs WHERE membership <> 'common'
