-- uses: poll_pairs
WITH judged AS (
    SELECT cycle_id,
           CASE WHEN membership <> 'common' THEN membership
                WHEN (a.etd, a.transship_etd) IS DISTINCT FROM (b.etd, b.transship_etd)
                THEN 'suppressed'
                WHEN (a.vessel, a.transship_vessels, a.voyage)
                     IS DISTINCT FROM (b.vessel, b.transship_vessels, b.voyage)
                THEN 'changed' ELSE 'unchanged' END AS kind
    FROM poll_pairs
    UNION ALL
    SELECT cycle_id, 'unchanged' FROM polled WHERE cycle_id = (SELECT min(cycle_id) FROM polled)
)
SELECT cycle_id, count(*) FILTER (kind = 'added') AS added,
       count(*) FILTER (kind = 'removed') AS removed, count(*) FILTER (kind = 'changed') AS changed,
       count(*) FILTER (kind = 'suppressed') AS suppressed,
       count(*) FILTER (kind = 'unchanged') AS unchanged,
       bool_or(kind IN ('added', 'removed', 'changed')) AS has_changes
FROM judged GROUP BY cycle_id
