-- uses: graded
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
       severity,
       row_number() OVER (
           PARTITION BY process_code
           ORDER BY cycle_id,
               list_position(
                   ['vessel', 'etd', 'transship_vessels', 'transship_etd', 'voyage'], field),
               logged_at, carrier NULLS FIRST, client NULLS FIRST, field, old_value NULLS FIRST,
               new_value NULLS FIRST, owner_email NULLS FIRST, booking_email NULLS FIRST,
               cs_email NULLS FIRST, transfer_reason NULLS FIRST, booking NULLS FIRST,
               containers NULLS FIRST, origin_port NULLS FIRST) AS row_in_group
FROM change_log JOIN graded USING (process_code)
