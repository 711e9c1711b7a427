-- uses: column_widths, graded
SELECT 'column' AS kind, column_name AS name, position AS first_position,
       position AS last_position, width, NULL::VARCHAR AS fill, NULL::BIGINT AS hidden_rows
FROM column_widths
UNION ALL
SELECT 'shipment', process_code, last_row - change_count + 1, last_row, NULL,
       CASE severity WHEN 'high' THEN 'FDE2E2' WHEN 'medium' THEN 'FFF9E5' ELSE 'E8F1FA' END,
       change_count - 1
FROM (SELECT *, (sum(change_count) OVER (ORDER BY process_code) + 1)::BIGINT AS last_row FROM graded)
