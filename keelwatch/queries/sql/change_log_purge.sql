-- uses: poll_pairs
SELECT * FROM change_log
WHERE process_code NOT IN (SELECT process_code FROM poll_pairs WHERE membership = 'removed')
