SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, carrier, count(*) AS log_rows,
       count(*) FILTER (field = 'vessel') AS vessel_changes,
       count(*) FILTER (field IN ('etd', 'transship_etd')) AS date_changes
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, logged_at) - to_minutes(unnest(range(0, 60, 10)))
               AS window_start
    FROM change_log
)
GROUP BY window_start, carrier
