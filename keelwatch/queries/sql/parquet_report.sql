-- uses: report_lines
SELECT *, row_in_group > 1 AS is_detail,
       'Shipment change report 2026-03-31 11:30:00' AS report_title
FROM report_lines
