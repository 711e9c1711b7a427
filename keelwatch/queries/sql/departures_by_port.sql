SELECT (SELECT name FROM ports WHERE location_id = origin_id) AS origin_port,
       count(*) AS movement_count, count(confirmed_at) AS departed
FROM movements GROUP BY 1
