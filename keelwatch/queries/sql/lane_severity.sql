-- uses: watched, graded
SELECT origin_port, destination_port, count(*) AS shipments,
       count(*) FILTER (severity IS NULL) AS unchanged, count(*) FILTER (severity = 'low') AS low,
       count(*) FILTER (severity = 'medium') AS medium, count(*) FILTER (severity = 'high') AS high
FROM (
    SELECT DISTINCT process_code,
           (SELECT name FROM ports WHERE location_id = origin_id) AS origin_port,
           (SELECT name FROM ports WHERE location_id = destination_id) AS destination_port
    FROM watched
) LEFT JOIN graded USING (process_code)
GROUP BY ALL
