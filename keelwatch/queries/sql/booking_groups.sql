WITH RECURSIVE ties AS (
    SELECT process_code, booking FROM movements
    UNION SELECT process_code, booking FROM shipment_snapshots
    UNION SELECT process_code, booking FROM change_log
), links AS (
    SELECT DISTINCT a.process_code AS one, b.process_code AS other
    FROM ties a JOIN ties b USING (booking) WHERE booking <> '' AND a.process_code <> b.process_code
), reached (process_code, start) AS (
    SELECT process_code, process_code FROM ties
    WHERE process_code IS NOT NULL AND process_code NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT other, start FROM reached JOIN links ON one = process_code WHERE other > start
)
SELECT process_code, min(start) AS group_code, count(*) OVER (PARTITION BY min(start)) AS group_size
FROM reached GROUP BY process_code
