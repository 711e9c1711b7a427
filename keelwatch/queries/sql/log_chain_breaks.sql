-- uses: log_chains
SELECT process_code, field, cycle_id, old_value, new_value, previous_cycle,
       previous_new AS expected_value
FROM log_chains WHERE place > 1 AND old_value IS DISTINCT FROM previous_new
