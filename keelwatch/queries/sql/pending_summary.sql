-- uses: field_changes
SELECT cycle_id, count(*) FILTER (membership = 'added') AS added,
       count(*) FILTER (membership = 'removed') AS removed,
       count(*) FILTER (NOT date_moved) AS changed, count(*) FILTER (date_moved) AS suppressed,
       count(*) FILTER (membership = 'common' AND date_moved IS NULL) AS unchanged,
       added + removed + changed > 0 AS has_changes
FROM current_pairs
LEFT JOIN (SELECT DISTINCT process_code, facts.date_moved FROM field_changes WHERE facts.is_current)
USING (process_code)
GROUP BY cycle_id
