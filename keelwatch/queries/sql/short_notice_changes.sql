-- uses: poll_pairs
SELECT cycle_id, process_code, b.carrier, b.client,
       concat_ws('+', if(a.vessel IS DISTINCT FROM b.vessel, 'vessel', NULL),
                 if(a.etd IS DISTINCT FROM b.etd, 'etd', NULL),
                 if(a.voyage IS DISTINCT FROM b.voyage, 'voyage', NULL)) AS fields,
       a.etd AS planned_etd, b.etd AS new_etd,
       (epoch_us(a.etd) - epoch_us(b.polled_at)) / 3.6e9 AS notice_hours
FROM poll_pairs WHERE membership = 'common' AND fields <> '' AND notice_hours < 72
