SELECT cycle_id,
       row_number() OVER (ORDER BY cycle_id) AS place,
       lag(cycle_id) OVER (ORDER BY cycle_id) AS previous_cycle,
       lead(cycle_id) OVER (ORDER BY cycle_id) AS next_cycle
FROM (SELECT DISTINCT cycle_id FROM shipment_snapshots)
