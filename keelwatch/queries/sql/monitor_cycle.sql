-- uses: log_after_cycle
SELECT * FROM log_after_cycle
