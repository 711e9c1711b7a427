-- uses: watched
SELECT movement_id, process_code, etd,
       (epoch_us(TIMESTAMP '2026-03-31 11:20:00') - epoch_us(etd)) // 86400000000 AS days_overdue,
       (SELECT email FROM staff WHERE staff_id = w.owner_id) AS owner_email,
       (SELECT min(confirmed_at) FROM movements m
        WHERE m.vessel_id = w.vessel_id AND m.voyage_id = w.voyage_id AND m.origin_id = w.origin_id)
           AS sailed_at
FROM watched w WHERE etd < TIMESTAMP '2026-03-31 11:20:00'
