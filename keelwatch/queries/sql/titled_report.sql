-- uses: report_lines
SELECT * EXCLUDE (severity, row_in_group),
       'Shipment change report 2026-03-31 11:30:00' AS report_title
FROM report_lines
