-- uses: polled
SELECT process_code, a.cycle_id AS first_cycle, a.etd AS first_etd, b.cycle_id AS last_cycle,
       b.vessel, b.voyage, b.etd, (epoch_us(b.etd) - epoch_us(a.etd)) / 3.6e9 AS drift_hours
FROM (
    SELECT process_code, arg_min(p, cycle_id) AS a, arg_max(p, cycle_id) AS b
    FROM polled p GROUP BY process_code
)
