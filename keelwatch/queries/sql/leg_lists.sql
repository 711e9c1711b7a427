-- uses: named_legs
SELECT movement_id, string_agg(DISTINCT port, ' / ' ORDER BY port) AS transship_ports,
       string_agg(DISTINCT vessel, ' / ' ORDER BY vessel) AS transship_vessels
FROM named_legs GROUP BY ALL
