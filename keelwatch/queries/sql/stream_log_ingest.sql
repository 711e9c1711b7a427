SELECT DISTINCT *, logged_at::DATE AS log_date FROM change_log
WHERE field IN ('vessel', 'etd', 'transship_vessels', 'transship_etd', 'voyage')
