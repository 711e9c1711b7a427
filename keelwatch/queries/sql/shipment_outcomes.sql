-- uses: polled
WITH earliest AS (SELECT DISTINCT ON (process_code) * FROM polled ORDER BY process_code, cycle_id),
latest AS (SELECT DISTINCT ON (process_code) * FROM polled ORDER BY process_code, cycle_id DESC),
departed AS (
    SELECT process_code, max(confirmed_at) AS departed_at FROM movements
    GROUP BY ALL HAVING bool_and(confirmed_at IS NOT NULL)
), logged AS (SELECT process_code, count(*) AS log_rows FROM change_log GROUP BY ALL)
SELECT process_code, latest.carrier, latest.client,
       earliest.etd AS first_etd, earliest.vessel AS first_vessel, earliest.voyage AS first_voyage,
       latest.etd AS last_etd, latest.vessel AS last_vessel, latest.voyage AS last_voyage,
       departed_at,
       (epoch_us(departed_at) - epoch_us(earliest.etd)) / 3.6e9 AS delay_hours,
       (epoch_us(departed_at) - epoch_us(latest.etd)) / 3.6e9 AS unannounced_hours,
       coalesce(log_rows, 0) AS log_rows
FROM earliest JOIN latest USING (process_code) JOIN departed USING (process_code)
LEFT JOIN logged USING (process_code)
