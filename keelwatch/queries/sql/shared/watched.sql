SELECT * FROM movements
WHERE process_code ILIKE 'EM%' AND etd IS NOT NULL AND confirmed_at IS NULL AND closed_at IS NULL
  AND movement_id IN (SELECT movement_id FROM movement_services WHERE service_type = 1)
