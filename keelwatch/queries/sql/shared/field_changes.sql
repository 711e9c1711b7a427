-- uses: poll_pairs, current_pairs
-- Every differing tracked field between polls, and between the last poll and the current view.
WITH pairs AS (
    SELECT *, false AS is_current FROM poll_pairs UNION ALL SELECT *, true FROM current_pairs
), fields AS (
    SELECT *,
           unnest(['vessel', 'etd', 'transship_vessels', 'transship_etd', 'voyage']) AS field,
           unnest([1, 2, 3, 4, 5]) AS field_order,
           unnest([a.vessel, replace(strftime(a.etd, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
                   a.transship_vessels,
                   replace(strftime(a.transship_etd, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
                   a.voyage]) AS old_value,
           unnest([b.vessel, replace(strftime(b.etd, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
                   b.transship_vessels,
                   replace(strftime(b.transship_etd, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
                   b.voyage]) AS new_value
    FROM pairs WHERE membership = 'common'
)
SELECT cycle_id, b.polled_at AS logged_at, process_code, b.carrier, b.client, field, old_value,
       new_value, b.owner_email, b.booking_email, b.cs_email, b.transfer_reason, b.booking,
       b.containers, b.origin_port,
       {'is_current': is_current,
        'field_order': field_order,
        'date_moved': a.etd IS DISTINCT FROM b.etd
                      OR a.transship_etd IS DISTINCT FROM b.transship_etd,
        'has_reason': regexp_matches(coalesce(b.transfer_reason, ''), '[^\pZ\t-\r\x1c-\x1f\x85]'),
        'unconfirmed': field LIKE 'transship%' AND NOT EXISTS (
            SELECT 1 FROM movements m
            WHERE m.process_code = fields.process_code AND m.confirmed_at IS NOT NULL)} AS facts
FROM fields WHERE old_value IS DISTINCT FROM new_value
