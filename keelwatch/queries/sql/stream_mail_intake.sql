-- uses: pdfs
SELECT * EXCLUDE (place, is_match) FROM pdfs WHERE is_match AND content IS NOT NULL
