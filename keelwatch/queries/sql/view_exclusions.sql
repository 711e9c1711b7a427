-- uses: watched
SELECT movement_id, process_code,
       CASE WHEN process_code IS NULL OR process_code NOT ILIKE 'EM%' THEN 'not_export'
            WHEN etd IS NULL THEN 'no_etd' WHEN confirmed_at IS NOT NULL THEN 'departed'
            WHEN closed_at IS NOT NULL THEN 'closed' ELSE 'no_freight_service' END AS cause
FROM movements ANTI JOIN watched USING (movement_id)
