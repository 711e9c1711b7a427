-- uses: current_rows
SELECT * FROM current_rows
