-- uses: polled
WITH logged AS (
    SELECT DISTINCT ON (process_code, field) process_code, field, new_value AS logged_value
    FROM change_log WHERE field IN ('vessel', 'etd', 'transship_vessels', 'transship_etd', 'voyage')
    ORDER BY cycle_id DESC, new_value DESC NULLS LAST
), seen AS (
    SELECT cycle_id, process_code,
           unnest(['vessel', 'etd', 'transship_vessels', 'transship_etd', 'voyage']) AS field,
           unnest([vessel, replace(strftime(etd, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
                   transship_vessels,
                   replace(strftime(transship_etd, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
                   voyage]) AS snapshot_value
    FROM polled WHERE cycle_id = (SELECT min(cycle_id) FROM polled)
)
SELECT process_code, field, logged_value, snapshot_value,
       CASE WHEN cycle_id IS NULL THEN 'not_in_snapshot'
            WHEN logged_value IS NOT DISTINCT FROM snapshot_value THEN 'match'
            ELSE 'outdated' END AS status
FROM logged LEFT JOIN seen USING (process_code, field)
