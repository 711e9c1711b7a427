-- uses: open_shipments
-- The row of the view that counts for each code.
SELECT DISTINCT ON (process_code) * EXCLUDE (destination_port)
FROM open_shipments ORDER BY ALL DESC NULLS LAST
