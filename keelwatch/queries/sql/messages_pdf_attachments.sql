-- uses: pdfs
SELECT mailbox, message_id, position, name, content, size FROM pdfs WHERE content IS NOT NULL
