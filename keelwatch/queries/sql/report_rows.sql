-- uses: report_lines
SELECT * EXCLUDE (severity, row_in_group) FROM report_lines
