WITH referring (table_name, column_name, target, ids) AS (VALUES
    ('movements', 'origin_id', 'port', (SELECT list(origin_id) FROM movements)),
    ('movements', 'destination_id', 'port', (SELECT list(destination_id) FROM movements)),
    ('movements', 'vessel_id', 'list vessel', (SELECT list(vessel_id) FROM movements)),
    ('movements', 'voyage_id', 'voyage', (SELECT list(voyage_id) FROM movements)),
    ('movements', 'client_id', 'party', (SELECT list(client_id) FROM movements)),
    ('movements', 'reason_id', 'list reason', (SELECT list(reason_id) FROM movements)),
    ('movements', 'owner_id', 'staff', (SELECT list(owner_id) FROM movements)),
    ('movements', 'booking_staff_id', 'staff', (SELECT list(booking_staff_id) FROM movements)),
    ('movements', 'cs_staff_id', 'staff', (SELECT list(cs_staff_id) FROM movements)),
    ('movement_services', 'movement_id', 'movement',
     (SELECT list(movement_id) FROM movement_services)),
    ('movement_services', 'supplier_id', 'party',
     (SELECT list(supplier_id) FROM movement_services)),
    ('movement_equipment', 'movement_id', 'movement',
     (SELECT list(movement_id) FROM movement_equipment)),
    ('movement_equipment', 'equipment_type_id', 'list equipment_type',
     (SELECT list(equipment_type_id) FROM movement_equipment)),
    ('movement_legs', 'movement_id', 'movement', (SELECT list(movement_id) FROM movement_legs)),
    ('movement_legs', 'location_id', 'port', (SELECT list(location_id) FROM movement_legs)),
    ('movement_legs', 'vessel_id', 'list vessel', (SELECT list(vessel_id) FROM movement_legs))
), known (target, id) AS (
    SELECT 'movement', movement_id FROM movements
    UNION ALL SELECT 'party', party_id FROM parties
    UNION ALL SELECT 'voyage', voyage_id FROM voyages
    UNION ALL SELECT 'port', location_id FROM ports
    UNION ALL SELECT 'staff', staff_id FROM staff
    UNION ALL SELECT 'list ' || kind, code_id FROM code_lists
), dangling AS (
    SELECT table_name, column_name, count(id) AS found, count(DISTINCT id) AS different
    FROM (SELECT * EXCLUDE (ids), unnest(ids) AS id FROM referring)
    ANTI JOIN known USING (target, id)
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(len(ids), 0) AS row_count,
       coalesce(len(ids) - list_count(ids), 0) AS null_rows, coalesce(found, 0) AS dangling_rows,
       coalesce(different, 0) AS dangling_ids
FROM referring LEFT JOIN dangling USING (table_name, column_name)
