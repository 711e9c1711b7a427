SELECT cycle_id, column_name, count(*) AS row_count, count(*) - count(cell) AS null_rows,
       count(DISTINCT cell) AS distinct_values,
       count(*) * 10 < 9 * lag(count(*), 1, 0) OVER (PARTITION BY column_name ORDER BY cycle_id)
           AS shrunk
FROM (SELECT cycle_id, COLUMNS(* EXCLUDE (cycle_id, polled_at))::VARCHAR FROM shipment_snapshots)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (cycle_id))))
GROUP BY cycle_id, column_name
