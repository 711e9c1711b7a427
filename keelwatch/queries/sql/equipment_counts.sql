-- uses: container_counts
SELECT * FROM container_counts
