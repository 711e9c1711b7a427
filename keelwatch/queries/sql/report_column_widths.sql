-- uses: column_widths
SELECT * FROM column_widths
