SELECT process_code, 0::BIGINT AS snapshot_rows, count(*) AS log_rows FROM change_log GROUP BY ALL
