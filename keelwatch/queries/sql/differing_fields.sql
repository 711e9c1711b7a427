-- uses: field_changes
SELECT process_code, string_agg(field, '+' ORDER BY facts.field_order) AS fields
FROM field_changes WHERE facts.is_current GROUP BY process_code
