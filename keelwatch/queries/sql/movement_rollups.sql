-- uses: described_movements
SELECT movement_id, containers, transship_etd, transship_ports, transship_vessels
FROM described_movements
