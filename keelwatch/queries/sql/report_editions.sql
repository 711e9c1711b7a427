WITH filed AS (
    SELECT process_code, list_min([
        logged_at::DATE + to_days(ahead) + INTERVAL '11:30:00' FOR ahead IN range(4)
        IF logged_at::DATE + to_days(ahead) + INTERVAL '11:30:00' >= logged_at
           AND isodow(logged_at + to_days(ahead)) <= 5]) AS edition_at
    FROM change_log
), counted AS (
    SELECT edition_at, process_code, count(*) AS new_changes,
           sum(count(*)) OVER (PARTITION BY process_code ORDER BY edition_at)::BIGINT
               AS change_count
    FROM filed GROUP BY edition_at, process_code
), tiers AS (SELECT *, [1, 1, 2, 3][least(change_count, 4)] AS tier FROM counted)
SELECT * EXCLUDE (tier), ['low', 'medium', 'high'][tier] AS severity,
       tier > lag(tier, 1, 1) OVER (PARTITION BY process_code ORDER BY edition_at) AS escalated
FROM tiers
