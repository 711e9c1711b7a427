-- uses: open_shipments
SELECT * FROM open_shipments
