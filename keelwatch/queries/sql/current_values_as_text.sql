-- uses: current_rows
SELECT process_code, vessel, replace(strftime(etd, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS etd,
       transship_vessels,
       replace(strftime(transship_etd, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS transship_etd,
       voyage
FROM current_rows
