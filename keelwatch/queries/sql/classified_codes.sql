-- uses: field_changes
SELECT process_code,
       CASE WHEN membership <> 'common' THEN membership
            WHEN process_code IN (SELECT process_code FROM field_changes WHERE facts.is_current)
            THEN 'changed' ELSE 'unchanged' END AS change_type
FROM current_pairs
