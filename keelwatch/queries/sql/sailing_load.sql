-- uses: watched
SELECT vessel_id, voyage_id,
       (SELECT name FROM code_lists WHERE kind = 'vessel' AND code_id = w.vessel_id) AS vessel,
       (SELECT name FROM voyages v WHERE v.voyage_id = w.voyage_id) AS voyage,
       count(DISTINCT w.movement_id) AS movement_count, count(DISTINCT client_id) AS client_count,
       count(e.movement_id) AS container_count, min(etd) AS first_etd, max(etd) AS last_etd
FROM watched w LEFT JOIN movement_equipment e ON e.movement_id = w.movement_id
GROUP BY vessel_id, voyage_id
