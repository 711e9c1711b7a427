-- uses: poll_pairs
WITH moves AS (
    SELECT cycle_id, membership, a.origin_port AS old_port, b.origin_port AS new_port,
           date_trunc('week', a.etd)::DATE AS old_week, date_trunc('week', b.etd)::DATE AS new_week,
           CASE WHEN membership <> 'common' THEN membership
                WHEN old_port IS DISTINCT FROM new_port OR new_week < old_week THEN 'other'
                WHEN new_week > old_week THEN 'rolled' ELSE 'stayed' END AS move
    FROM poll_pairs
), sides AS (
    SELECT cycle_id, old_port AS origin_port, old_week AS week_start, move, false AS is_now
    FROM moves WHERE membership <> 'added'
    UNION ALL
    SELECT cycle_id, new_port, new_week, move, true FROM moves WHERE membership <> 'removed'
)
SELECT cycle_id, origin_port, week_start,
       count(*) FILTER (NOT is_now) AS opening,
       count(*) FILTER (move = 'added') AS added,
       count(*) FILTER (is_now AND move = 'rolled') AS rolled_in,
       count(*) FILTER (is_now AND move = 'other') AS other_in,
       count(*) FILTER (move = 'removed') AS removed,
       count(*) FILTER (NOT is_now AND move = 'rolled') AS rolled_out,
       count(*) FILTER (NOT is_now AND move = 'other') AS other_out,
       count(*) FILTER (is_now) AS closing
FROM sides GROUP BY ALL
