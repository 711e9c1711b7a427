-- uses: named_legs
SELECT movement_id, etd, port, vessel FROM named_legs
