-- uses: cycles, polled
SELECT process_code, row_number() OVER in_order AS span, min(cycle_id) AS first_cycle,
       max(cycle_id) AS last_cycle, count(*) AS cycles,
       island - lag(island) OVER in_order AS missed_before, bool_or(next_cycle IS NULL) AS is_open
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY process_code ORDER BY place) AS island
    FROM polled JOIN cycles USING (cycle_id)
)
GROUP BY process_code, island
WINDOW in_order AS (PARTITION BY process_code ORDER BY island)
