SELECT cycle_id, process_code, field, count(DISTINCT [cell]) AS value_count, count(*) AS row_count
FROM (
    SELECT *, unnest(['vessel', 'etd', 'transship_vessels', 'transship_etd', 'voyage']) AS field,
           unnest([vessel, etd::VARCHAR, transship_vessels, transship_etd::VARCHAR, voyage]) AS cell
    FROM shipment_snapshots
)
GROUP BY ALL HAVING value_count > 1
