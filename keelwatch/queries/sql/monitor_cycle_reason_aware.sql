-- uses: field_changes
SELECT * EXCLUDE (facts) FROM field_changes
WHERE facts.is_current AND (facts.has_reason OR NOT facts.date_moved) AND NOT facts.unconfirmed
