SELECT field, old_value, new_value, count(*) AS log_rows, count(DISTINCT process_code) AS shipments
FROM change_log
WHERE field IN ('vessel', 'voyage', 'transship_vessels') AND old_value <> new_value
  AND regexp_replace(lower(old_value), '[\pZ\t-\r\x85]', '', 'g')
      = regexp_replace(lower(new_value), '[\pZ\t-\r\x85]', '', 'g')
GROUP BY ALL
