-- uses: field_changes
SELECT cycle_id, process_code, field, old_value, new_value,
       if(facts.date_moved, 'lost_to_reason', 'lost_to_confirmation') AS fate
FROM field_changes WHERE NOT facts.is_current AND (facts.date_moved OR facts.unconfirmed)
