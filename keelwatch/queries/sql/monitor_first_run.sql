-- uses: open_shipments
SELECT * EXCLUDE (destination_port) FROM open_shipments
