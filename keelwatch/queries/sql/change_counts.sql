SELECT process_code, count(*) AS change_count FROM change_log GROUP BY ALL
