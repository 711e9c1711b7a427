-- uses: field_changes
WITH combinations AS (
    SELECT policy,
           unnest(['vessel', 'etd', 'transship_vessels', 'transship_etd', 'voyage']) AS field
    FROM (SELECT unnest(['as_written', 'reason_aware', 'ungated']) AS policy)
), judged AS (
    SELECT policy, field,
           CASE WHEN cycle_id IS NULL THEN NULL WHEN policy = 'ungated' THEN 'logged'
                WHEN facts.date_moved AND (policy = 'as_written' OR NOT facts.has_reason)
                THEN 'reason' WHEN facts.unconfirmed THEN 'confirmation' ELSE 'logged' END AS fate
    FROM combinations LEFT JOIN (FROM field_changes WHERE NOT facts.is_current) USING (field)
)
SELECT policy, field, count(fate) AS detected, count(*) FILTER (fate = 'reason') AS lost_to_reason,
       count(*) FILTER (fate = 'confirmation') AS lost_to_confirmation,
       count(*) FILTER (fate = 'logged') AS logged
FROM judged GROUP BY ALL
