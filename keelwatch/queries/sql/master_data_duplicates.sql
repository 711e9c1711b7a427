WITH entries AS (
    SELECT 'party' AS kind, party_id AS entry_id, name FROM parties
    UNION ALL SELECT 'port', location_id, name FROM ports
    UNION ALL SELECT 'vessel', code_id, name FROM code_lists WHERE kind = 'vessel'
), used AS (
    SELECT 'party' AS kind, client_id AS entry_id FROM movements
    UNION ALL SELECT 'party', supplier_id FROM movement_services
    UNION ALL SELECT 'port', origin_id FROM movements
    UNION ALL SELECT 'port', destination_id FROM movements
    UNION ALL SELECT 'port', location_id FROM movement_legs
    UNION ALL SELECT 'vessel', vessel_id FROM movements
    UNION ALL SELECT 'vessel', vessel_id FROM movement_legs
), counted AS (
    SELECT kind, entry_id, name, count(used.entry_id) AS uses,
           regexp_replace(lower(name), '[\pZ\t-\r\x85]', '', 'g') AS spelling
    FROM entries LEFT JOIN used USING (kind, entry_id) GROUP BY kind, entry_id, name
)
SELECT kind, entry_id, name, count(*) OVER (PARTITION BY kind, spelling) AS group_size, uses,
       first(entry_id) OVER (PARTITION BY kind, spelling ORDER BY uses DESC, entry_id) AS keep_id
FROM counted WHERE spelling <> '' QUALIFY group_size > 1
