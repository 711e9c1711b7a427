SELECT ['carrier_reason', 'carrier', 'reason', 'total'][grouping(carrier, reason) + 1] AS level,
       carrier, reason, count(*) AS log_rows,
       count(DISTINCT (process_code, cycle_id)) AS change_sets,
       count(DISTINCT process_code) AS shipments
FROM (
    SELECT *, nullif(regexp_replace(
        lower(transfer_reason), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS reason
    FROM change_log
)
GROUP BY CUBE (carrier, reason)
