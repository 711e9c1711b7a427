-- uses: field_changes
SELECT process_code, field, old_value, new_value FROM field_changes WHERE facts.is_current
