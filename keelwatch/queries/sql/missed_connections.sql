-- uses: watched, named_legs
SELECT movement_id, process_code, w.etd, count(*) AS missed_legs, min(l.etd) AS leg_etd,
       first(port ORDER BY l.etd, location_id NULLS LAST) AS leg_port
FROM watched w JOIN (SELECT DISTINCT * FROM named_legs) l USING (movement_id)
WHERE l.etd <= w.etd GROUP BY ALL
