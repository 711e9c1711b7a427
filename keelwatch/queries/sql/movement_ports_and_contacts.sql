-- uses: described_movements
SELECT movement_id, origin_port, destination_port, owner_email, booking_email, cs_email
FROM described_movements
