SELECT cycle_id, old_value AS old_vessel, new_value AS new_vessel, min(logged_at) AS logged_at,
       count(DISTINCT process_code) AS shipments, count(DISTINCT client) AS client_count
FROM change_log WHERE field = 'vessel' GROUP BY ALL HAVING shipments >= 3
