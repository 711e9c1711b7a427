-- uses: watched
SELECT DISTINCT ON (own.movement_id) own.movement_id, own.process_code, own.etd,
       other.etd AS next_etd, other.vessel_id AS next_vessel_id, other.voyage_id AS next_voyage_id,
       (epoch_us(other.etd) - epoch_us(own.etd)) / 3.6e9 AS wait_hours
FROM watched AS own
LEFT JOIN (
    SELECT * FROM movements
    WHERE confirmed_at IS NULL AND closed_at IS NULL AND etd > TIMESTAMP '2026-03-31 11:20:00'
      AND vessel_id IS NOT NULL AND voyage_id IS NOT NULL
) AS other
  ON other.origin_id = own.origin_id AND other.destination_id = own.destination_id
 AND other.etd > own.etd
 AND (other.vessel_id IS DISTINCT FROM own.vessel_id
      OR other.voyage_id IS DISTINCT FROM own.voyage_id)
ORDER BY own.movement_id, other.etd, other.vessel_id, other.voyage_id
