-- uses: field_changes
SELECT * EXCLUDE (facts) FROM field_changes WHERE facts.is_current
