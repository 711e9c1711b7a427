-- uses: container_counts, named_legs
SELECT m.*,
       (SELECT name FROM ports WHERE location_id = m.origin_id) AS origin_port,
       (SELECT name FROM ports WHERE location_id = m.destination_id) AS destination_port,
       (SELECT name FROM code_lists WHERE kind = 'vessel' AND code_id = m.vessel_id) AS vessel,
       (SELECT name FROM voyages v WHERE v.voyage_id = m.voyage_id) AS voyage,
       (SELECT name FROM parties WHERE party_id = m.client_id) AS client,
       (SELECT name FROM code_lists WHERE kind = 'reason' AND code_id = m.reason_id)
           AS transfer_reason,
       (SELECT email FROM staff WHERE staff_id = m.owner_id) AS owner_email,
       (SELECT email FROM staff WHERE staff_id = m.booking_staff_id) AS booking_email,
       (SELECT email FROM staff WHERE staff_id = m.cs_staff_id) AS cs_email,
       (SELECT min(l.etd) FROM named_legs l WHERE l.movement_id = m.movement_id) AS transship_etd,
       (SELECT string_agg(DISTINCT l.port, ' / ' ORDER BY l.port)
        FROM named_legs l WHERE l.movement_id = m.movement_id) AS transship_ports,
       (SELECT string_agg(DISTINCT l.vessel, ' / ' ORDER BY l.vessel)
        FROM named_legs l WHERE l.movement_id = m.movement_id) AS transship_vessels,
       (SELECT string_agg(quantity || ' X ' || equipment_type, ' / ' ORDER BY equipment_type)
        FROM container_counts c WHERE c.movement_id = m.movement_id) AS containers
FROM movements m
