-- uses: field_changes
SELECT process_code, max(confirmed_at) AS confirmed_at
FROM (SELECT DISTINCT process_code FROM field_changes WHERE facts.is_current)
LEFT JOIN movements USING (process_code) GROUP BY ALL
