-- uses: report_lines
SELECT process_code, field, row_in_group, row_in_group > 1 AS is_detail FROM report_lines
