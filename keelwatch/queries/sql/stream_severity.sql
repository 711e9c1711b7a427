-- uses: graded
SELECT process_code, change_count, severity, max(logged_at) AS last_logged_at,
       list(logged_at ORDER BY logged_at)[4] AS high_since
FROM change_log JOIN graded USING (process_code) GROUP BY ALL
