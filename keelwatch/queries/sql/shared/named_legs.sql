SELECT l.*,
       (SELECT name FROM ports p WHERE p.location_id = l.location_id) AS port,
       (SELECT name FROM code_lists WHERE kind = 'vessel' AND code_id = l.vessel_id) AS vessel
FROM movement_legs l
