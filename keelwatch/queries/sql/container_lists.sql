-- uses: container_counts
SELECT movement_id,
       string_agg(quantity || ' X ' || equipment_type, ' / ' ORDER BY equipment_type) AS containers
FROM container_counts GROUP BY ALL
