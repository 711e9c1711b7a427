-- uses: container_counts
SELECT *, quantity || ' X ' || equipment_type AS label FROM container_counts
