WITH chosen AS (
    SELECT DISTINCT ON (process_code, cycle_id, field) *,
           list_position(['vessel', 'etd', 'transship_vessels', 'transship_etd', 'voyage'], field)
               AS place
    FROM change_log ORDER BY old_value DESC NULLS LAST, new_value DESC NULLS LAST
)
SELECT process_code, cycle_id, string_agg(field, '+' ORDER BY place) AS fields,
       max(old_value) FILTER (field = 'vessel') AS vessel_old,
       max(old_value) FILTER (field = 'voyage') AS voyage_old,
       max(new_value) FILTER (field = 'vessel') AS vessel_new,
       max(new_value) FILTER (field = 'voyage') AS voyage_new,
       max(old_value) FILTER (field = 'etd') AS etd_old,
       max(new_value) FILTER (field = 'etd') AS etd_new,
       max(old_value) FILTER (field = 'transship_vessels') AS transship_vessels_old,
       max(new_value) FILTER (field = 'transship_vessels') AS transship_vessels_new,
       max(old_value) FILTER (field = 'transship_etd') AS transship_etd_old,
       max(new_value) FILTER (field = 'transship_etd') AS transship_etd_new
FROM chosen WHERE place IS NOT NULL GROUP BY ALL
