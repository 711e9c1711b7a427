-- uses: cycles, polled
WITH islands AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY process_code, vessel, etd, transship_vessels, transship_etd, voyage
        ORDER BY place) AS island
    FROM polled JOIN cycles USING (cycle_id)
), runs AS (
    SELECT process_code, vessel, etd, transship_vessels, transship_etd, voyage, island,
           min(cycle_id) AS from_cycle, last(next_cycle ORDER BY cycle_id) AS to_cycle
    FROM islands GROUP BY ALL
)
SELECT r.process_code,
       row_number() OVER (PARTITION BY r.process_code ORDER BY from_cycle) AS version,
       from_cycle, to_cycle,
       CASE WHEN p.cycle_id IS NOT NULL THEN 'changed' WHEN to_cycle IS NOT NULL THEN 'removed' END
           AS ended_by,
       r.vessel, r.etd, r.transship_vessels, r.transship_etd, r.voyage
FROM runs r LEFT JOIN polled p ON p.process_code = r.process_code AND p.cycle_id = r.to_cycle
