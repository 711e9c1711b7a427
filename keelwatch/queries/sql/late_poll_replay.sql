-- uses: cycles, polled
-- The log of a monitor that saw every cycle, against that of one that missed the late ones.
WITH seen AS (
    SELECT is_corrected, cycle_id,
           lag(cycle_id) OVER (PARTITION BY is_corrected ORDER BY cycle_id) AS compared_with,
           count(*) OVER (PARTITION BY is_corrected ORDER BY cycle_id DESC) AS from_here_on
    FROM (SELECT *, unnest([false, true]) AS is_corrected FROM cycles)
    WHERE is_corrected OR place % 2 = 1 OR next_cycle IS NULL
), staying AS (
    SELECT * FROM seen JOIN polled USING (cycle_id)
    QUALIFY from_here_on
            = count(*) OVER (PARTITION BY is_corrected, process_code ORDER BY cycle_id DESC)
), fields AS (
    SELECT b.*, unnest(['vessel', 'transship_vessels', 'voyage']) AS field,
           unnest([a.vessel, a.transship_vessels, a.voyage]) AS old_value,
           unnest([b.vessel, b.transship_vessels, b.voyage]) AS new_value
    FROM staying b JOIN polled a ON a.cycle_id = b.compared_with AND a.process_code = b.process_code
    WHERE a.etd IS NOT DISTINCT FROM b.etd AND a.transship_etd IS NOT DISTINCT FROM b.transship_etd
)
SELECT CASE WHEN count(*) = 2 THEN 'kept' WHEN bool_or(is_corrected) THEN 'added'
            ELSE 'withdrawn' END AS status,
       cycle_id, polled_at AS logged_at, process_code, carrier, client, field, old_value, new_value,
       owner_email, booking_email, cs_email, transfer_reason, booking, containers, origin_port
FROM fields
WHERE old_value IS DISTINCT FROM new_value
  AND (field <> 'transship_vessels'
       OR process_code IN (SELECT process_code FROM movements WHERE confirmed_at IS NOT NULL))
GROUP BY ALL
