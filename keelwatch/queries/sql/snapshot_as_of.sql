-- uses: polled
WITH reports AS (
    SELECT DISTINCT polled_at::DATE + INTERVAL '11:30:00' AS as_of
    FROM shipment_snapshots WHERE isodow(polled_at) <= 5
), times AS (SELECT cycle_id, max(polled_at) AS moment FROM shipment_snapshots GROUP BY ALL),
chosen AS (
    SELECT as_of, (SELECT max(cycle_id) FROM times WHERE moment <= as_of) AS cycle_id FROM reports
)
SELECT as_of, process_code, cycle_id, vessel, etd, transship_vessels, transship_etd, voyage
FROM chosen JOIN polled USING (cycle_id)
