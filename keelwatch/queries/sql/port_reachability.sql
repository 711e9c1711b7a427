WITH RECURSIVE routes AS (
    SELECT list_concat([origin_id], stops, [destination_id]) AS route
    FROM movements LEFT JOIN (
        SELECT movement_id,
               list(location_id ORDER BY etd NULLS LAST, location_id NULLS LAST) AS stops
        FROM movement_legs GROUP BY movement_id
    ) USING (movement_id)
), links AS (
    SELECT DISTINCT * FROM (SELECT unnest(route) AS from_id, unnest(route[2:]) AS to_id FROM routes)
    WHERE from_id <> to_id AND from_id IN (SELECT location_id FROM ports)
      AND to_id IN (SELECT location_id FROM ports)
), spreading (from_id, hops, frontier, seen) AS (
    SELECT DISTINCT from_id, 0::BIGINT, [from_id], [from_id] FROM links
    UNION ALL
    SELECT s.from_id, hops + 1, list(DISTINCT to_id), any_value(seen) || list(DISTINCT to_id)
    FROM (SELECT *, unnest(frontier) AS via FROM spreading) s JOIN links l ON l.from_id = via
    WHERE NOT list_contains(seen, to_id) GROUP BY s.from_id, hops
)
SELECT from_id, unnest(frontier) AS to_id, hops FROM spreading WHERE hops > 0
