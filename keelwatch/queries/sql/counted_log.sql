SELECT *, count(*) OVER (PARTITION BY process_code) AS change_count FROM change_log
