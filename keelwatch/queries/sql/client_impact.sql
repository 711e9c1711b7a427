WITH per_code AS (
    SELECT client, process_code, count(*) AS log_rows, max(coalesce(list_sum([
        try_cast(regexp_extract(item, '^([0-9]{1,9}) X ', 1) AS BIGINT)
        FOR item IN string_split(containers, ' / ')]), 0)) AS total
    FROM change_log GROUP BY ALL
)
SELECT client, sum(log_rows)::BIGINT AS log_rows, count(*) AS shipments,
       sum(total)::BIGINT AS container_count, rank() OVER (ORDER BY sum(total) DESC) AS impact_rank
FROM per_code GROUP BY client
