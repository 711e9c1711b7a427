-- uses: log_chains
SELECT process_code, field, first(old_value ORDER BY place) AS original_value,
       last(new_value ORDER BY place) AS latest_value, min(cycle_id) AS first_cycle,
       max(cycle_id) AS last_cycle, count(*) AS entries,
       original_value IS DISTINCT FROM latest_value AS is_net_change
FROM log_chains GROUP BY process_code, field
