-- uses: graded
WITH latest AS (
    SELECT * FROM change_log QUALIFY cycle_id = max(cycle_id) OVER (PARTITION BY process_code)
), addresses AS (
    SELECT DISTINCT process_code, unnest([1, 2, 3]) AS place,
           lower(trim(unnest([owner_email, booking_email, cs_email]), ' ')) AS email
    FROM latest
), contacts AS (
    SELECT process_code, email,
           string_agg(['owner', 'booking', 'cs'][place], '+' ORDER BY place) AS roles
    FROM addresses WHERE email <> '' GROUP BY ALL
)
SELECT email, process_code, roles, change_count, severity
FROM graded LEFT JOIN contacts USING (process_code)
