SELECT * FROM change_log
