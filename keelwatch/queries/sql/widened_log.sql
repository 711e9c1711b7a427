-- uses: report_lines
SELECT process_code, field, COLUMNS('_(old|new)$') FROM report_lines
