WITH greatest_rows AS (
    SELECT DISTINCT ON (cycle_id, process_code, carrier) *
    FROM shipment_snapshots ORDER BY ALL DESC NULLS LAST
), as_text AS (
    SELECT * EXCLUDE (polled_at) REPLACE (
        replace(strftime(etd, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS etd,
        replace(strftime(transship_etd, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS transship_etd)
    FROM greatest_rows
), cells AS (
    SELECT * FROM as_text UNPIVOT INCLUDE NULLS (
        cell FOR field IN (COLUMNS(* EXCLUDE (cycle_id, process_code, carrier))))
), a AS (SELECT * FROM cells WHERE cycle_id = (SELECT min(cycle_id) FROM cells)),
b AS (SELECT * FROM cells WHERE cycle_id = (SELECT max(cycle_id) FROM cells))
SELECT DISTINCT coalesce(a.process_code, b.process_code) AS process_code,
       coalesce(a.carrier, b.carrier) AS carrier,
       CASE WHEN a.field IS NULL THEN 'added' WHEN b.field IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       if(a.field = b.field, a.field, NULL) AS field,
       if(a.field = b.field, a.cell, NULL) AS old_value,
       if(a.field = b.field, b.cell, NULL) AS new_value
FROM a FULL JOIN b
  ON a.process_code = b.process_code AND a.carrier IS NOT DISTINCT FROM b.carrier
 AND a.field = b.field
WHERE a.field IS DISTINCT FROM b.field OR a.cell IS DISTINCT FROM b.cell
