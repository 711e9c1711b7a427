SELECT process_code, count(*) AS movement_count,
       count(*) FILTER (confirmed_at IS NOT NULL) AS confirmed_count,
       max(confirmed_at) AS confirmed_at
FROM movements GROUP BY process_code HAVING process_code IS NOT NULL
