-- uses: polled
WITH valued AS (
    SELECT cycle_id, process_code, row(*COLUMNS(* EXCLUDE (cycle_id, polled_at))) AS shipment
    FROM polled
), written AS (
    SELECT * FROM valued
    QUALIFY shipment
        IS DISTINCT FROM lag(shipment) OVER (PARTITION BY process_code ORDER BY cycle_id)
), totals AS (
    SELECT process_code, min(cycle_id) AS first_cycle, max(cycle_id) AS updated_cycle,
           count(*) - 1 AS updates
    FROM written GROUP BY ALL
)
SELECT * EXCLUDE (cycle_id, polled_at), cycle_id = (SELECT max(cycle_id) FROM polled) AS is_open
FROM polled JOIN totals USING (process_code)
QUALIFY cycle_id = max(cycle_id) OVER (PARTITION BY process_code)
