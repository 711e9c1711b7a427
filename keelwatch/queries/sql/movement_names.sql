-- uses: described_movements
SELECT movement_id, vessel, voyage, client, transfer_reason FROM described_movements
