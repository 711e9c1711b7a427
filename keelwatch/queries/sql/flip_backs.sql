-- uses: log_chains
SELECT process_code, field, cycle_id, previous_cycle AS undone_cycle, new_value AS restored_value,
       old_value AS interim_value
FROM log_chains
WHERE place > 1 AND old_value IS DISTINCT FROM new_value
  AND new_value IS NOT DISTINCT FROM previous_old AND old_value IS NOT DISTINCT FROM previous_new
