SELECT movement_id, process_code, (SELECT name FROM parties WHERE party_id = supplier_id) AS carrier
FROM movements JOIN movement_services USING (movement_id) WHERE service_type = 1
