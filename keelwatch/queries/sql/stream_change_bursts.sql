WITH gaps AS (
    SELECT process_code, logged_at, logged_at > INTERVAL 60 MINUTE
               + lag(logged_at) OVER (PARTITION BY process_code ORDER BY logged_at) AS after_gap
    FROM change_log
), numbered AS (
    SELECT *,
           count(*) FILTER (after_gap) OVER (PARTITION BY process_code ORDER BY logged_at) AS burst
    FROM gaps
)
SELECT process_code, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS log_rows
FROM numbered GROUP BY process_code, burst
