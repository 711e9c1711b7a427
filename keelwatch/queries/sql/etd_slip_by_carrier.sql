WITH parsed AS (
    SELECT carrier, [
        if(text IN (strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'),
                    strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'))
           AND year(try_cast(text AS TIMESTAMP)) BETWEEN 1 AND 9999,
           epoch_us(try_cast(text AS TIMESTAMP)), NULL)
        FOR text IN [old_value, new_value]] AS times
    FROM (SELECT DISTINCT * FROM change_log WHERE field = 'etd')
), slips AS (SELECT carrier, (times[2] - times[1]) / 3.6e9 AS slip FROM parsed)
SELECT carrier, count(slip) AS readable, count(*) - count(slip) AS unreadable,
       avg(slip) AS mean_hours,
       list(slip ORDER BY slip)[(count(slip) + 1) // 2] AS median_hours,
       list(slip ORDER BY slip)[(9 * count(slip) + 9) // 10] AS p90_hours, max(slip) AS max_hours
FROM slips GROUP BY carrier
