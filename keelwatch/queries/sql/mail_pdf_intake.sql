-- uses: pdfs
SELECT mailbox, message_id, position, name, content, size
FROM pdfs WHERE place <= 100 AND is_match AND content IS NOT NULL
