-- uses: watched, described_movements
SELECT process_code, etd, origin_port, destination_port, vessel, transship_etd, transship_ports,
       transship_vessels, owner_email, booking_email, cs_email,
       (SELECT name FROM parties WHERE party_id = s.supplier_id) AS carrier,
       client, transfer_reason, voyage, booking, containers
FROM described_movements JOIN movement_services s USING (movement_id)
WHERE service_type = 1 AND movement_id IN (SELECT movement_id FROM watched)
