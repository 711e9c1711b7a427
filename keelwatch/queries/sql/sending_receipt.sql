SELECT TIMESTAMP '2026-03-31 11:30:00' AS last_sent, count(*) AS exported_rows FROM change_log
