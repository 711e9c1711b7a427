-- uses: log_after_cycle
SELECT process_code, carrier, client, change_count, field,
       if(field = 'vessel', old_value, NULL) AS vessel_old,
       if(field = 'voyage', old_value, NULL) AS voyage_old,
       if(field = 'vessel', new_value, NULL) AS vessel_new,
       if(field = 'voyage', new_value, NULL) AS voyage_new,
       if(field = 'etd', old_value, NULL) AS etd_old,
       if(field = 'etd', new_value, NULL) AS etd_new,
       if(field = 'transship_vessels', old_value, NULL) AS transship_vessels_old,
       if(field = 'transship_vessels', new_value, NULL) AS transship_vessels_new,
       if(field = 'transship_etd', old_value, NULL) AS transship_etd_old,
       if(field = 'transship_etd', new_value, NULL) AS transship_etd_new,
       booking, containers, origin_port, owner_email, booking_email, cs_email, transfer_reason,
       ['low', 'low', 'medium', 'high'][least(change_count, 4)] AS severity,
       'Shipment change report 2026-03-31 11:30:00' AS report_title
FROM (SELECT *, count(*) OVER (PARTITION BY process_code) AS change_count FROM log_after_cycle)
