-- uses: poll_changes
SELECT * FROM poll_changes
