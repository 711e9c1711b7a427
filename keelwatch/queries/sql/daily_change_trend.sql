WITH daily AS (
    SELECT carrier, logged_at::DATE AS log_date, count(DISTINCT process_code) AS changed
    FROM change_log GROUP BY ALL
), grid AS (
    SELECT carrier, unnest((SELECT list(DISTINCT log_date) FROM daily)) AS log_date
    FROM (SELECT DISTINCT carrier FROM daily)
)
SELECT g.carrier, g.log_date,
       coalesce(max(changed) FILTER (d.log_date = g.log_date), 0) AS shipments,
       coalesce(sum(changed) FILTER (d.log_date < g.log_date), 0) / 7 AS previous_mean,
       shipments >= 5 AND shipments > 2 * previous_mean AS is_spike
FROM grid g LEFT JOIN daily d
  ON d.carrier IS NOT DISTINCT FROM g.carrier AND d.log_date BETWEEN g.log_date - 7 AND g.log_date
GROUP BY g.carrier, g.log_date
