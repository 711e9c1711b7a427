-- The distinct entries of each code and field, each with the entry before it.
SELECT *, row_number() OVER chain AS place, lag(cycle_id) OVER chain AS previous_cycle,
       lag(old_value) OVER chain AS previous_old, lag(new_value) OVER chain AS previous_new
FROM (SELECT DISTINCT process_code, field, cycle_id, old_value, new_value FROM change_log)
WINDOW chain AS (
    PARTITION BY process_code, field ORDER BY cycle_id, old_value NULLS FIRST, new_value NULLS FIRST
)
