SELECT process_code, count(*) AS change_count,
       CASE WHEN count(*) >= 4 THEN 'high' WHEN count(*) = 3 THEN 'medium' ELSE 'low' END
           AS severity
FROM change_log GROUP BY ALL
