-- uses: field_changes
SELECT * EXCLUDE (facts) FROM field_changes c
WHERE NOT facts.is_current AND NOT facts.date_moved AND NOT facts.unconfirmed
  AND (SELECT count(*) FROM cycles WHERE cycle_id > c.cycle_id)
      = (SELECT count(*) FROM polled WHERE cycle_id > c.cycle_id AND process_code = c.process_code)
