WITH entries AS (
    SELECT DISTINCT process_code, field, logged_at, old_value, new_value FROM change_log
    WHERE field IN ('vessel', 'etd', 'transship_vessels', 'transship_etd', 'voyage')
), polled AS (
    SELECT *, time_bucket(to_minutes(interval_minutes), logged_at - INTERVAL 1 MICROSECOND)
              + to_minutes(interval_minutes) AS poll
    FROM (SELECT *, unnest([10, 30, 60, 360, 1440]::BIGINT[]) AS interval_minutes FROM entries)
), netted AS (
    SELECT interval_minutes, process_code, poll, field, count(*) AS size,
           date_diff('microsecond', min(logged_at), poll) / 6e7 AS wait,
           first(old_value ORDER BY logged_at, old_value NULLS FIRST) IS DISTINCT FROM
           last(new_value ORDER BY logged_at, old_value NULLS FIRST, new_value NULLS FIRST)
               AS is_seen
    FROM polled GROUP BY interval_minutes, process_code, poll, field
), date_moves AS (
    SELECT DISTINCT interval_minutes, process_code, poll, true AS date_moved
    FROM netted WHERE is_seen AND field IN ('etd', 'transship_etd')
)
SELECT interval_minutes, field, sum(size)::BIGINT AS entries, count(*) FILTER (is_seen) AS seen,
       sum(if(is_seen, 0, size))::BIGINT AS unseen_entries,
       count(*) FILTER (is_seen AND date_moved) AS gated,
       avg(wait) FILTER (is_seen) AS mean_wait_minutes
FROM netted LEFT JOIN date_moves USING (interval_minutes, process_code, poll) GROUP BY ALL
