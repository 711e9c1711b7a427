-- uses: field_changes
SELECT cycle_id, process_code, facts.is_current AS is_current, count(*) AS field_count,
       '{"key":' || to_json(process_code) || ',"diff":{' || string_agg(
           '"' || field || '":' || json_object('old', old_value, 'new', new_value),
           ',' ORDER BY facts.field_order) || '}}' AS document
FROM field_changes WHERE NOT facts.date_moved
GROUP BY cycle_id, process_code, facts.is_current
