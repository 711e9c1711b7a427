-- uses: report_lines
SELECT *, row_in_group > 1 AS is_detail FROM report_lines
