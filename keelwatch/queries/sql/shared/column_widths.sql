-- uses: report_lines
WITH shown AS (SELECT * EXCLUDE (severity, row_in_group) FROM report_lines),
cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shown) ON COLUMNS(*) INTO NAME column_name VALUE cell
), headers AS (
    SELECT unnest(names) AS column_name, generate_subscripts(names, 1) AS position
    FROM (SELECT ['process_code', 'carrier', 'client', 'change_count', 'field', 'vessel_old',
                  'voyage_old', 'vessel_new', 'voyage_new', 'etd_old', 'etd_new',
                  'transship_vessels_old', 'transship_vessels_new', 'transship_etd_old',
                  'transship_etd_new', 'booking', 'containers', 'origin_port', 'owner_email',
                  'booking_email', 'cs_email', 'transfer_reason'] AS names)
)
SELECT column_name, position, greatest(max(length(cell)), length(column_name)) AS longest,
       least(greatest(longest + 2, 10), 50) AS width
FROM headers LEFT JOIN cells USING (column_name) GROUP BY column_name, position
